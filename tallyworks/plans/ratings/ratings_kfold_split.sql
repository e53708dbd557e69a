SELECT *, (5 * (row_number() OVER (ORDER BY line_no) - 1) // count(*) OVER () + 1)::INT AS test_fold
FROM ratings
