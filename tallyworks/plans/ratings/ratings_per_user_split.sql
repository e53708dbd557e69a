SELECT *, user_rank <= 10 AS in_test_a, user_rank BETWEEN 11 AND 20 AS in_test_b
FROM (
    SELECT line_no, user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY line_no) AS user_rank
    FROM ratings
)
