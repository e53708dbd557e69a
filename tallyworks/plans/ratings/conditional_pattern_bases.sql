WITH baskets AS (
    SELECT min(user_id) AS basket, items
    FROM (SELECT user_id, list_sort(list(DISTINCT item_id)) AS items FROM ratings WHERE rating IN (4, 5) GROUP BY 1)
    GROUP BY items
), entries AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n FROM (SELECT basket, unnest(items) AS item_id FROM baskets)
), ordered AS (
    SELECT list(item_id ORDER BY n DESC, item_id) AS items
    FROM entries
    WHERE n >= 3 AND n * 20 >= (SELECT count(*) FROM baskets)
    GROUP BY basket
)
SELECT items[place] AS item_id, items[1:place - 1] AS prefix_ids, count(*) AS n_baskets
FROM (SELECT items, unnest(range(2, len(items) + 1)) AS place FROM ordered)
GROUP BY ALL
