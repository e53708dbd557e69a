used AS (SELECT * FROM ratings WHERE rating BETWEEN 1 AND 5)
