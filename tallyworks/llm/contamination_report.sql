WITH document_words AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
item_words AS (
    SELECT item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS size
    FROM benchmark),
windows AS (
    SELECT item_id, size, unnest([array_to_string(words[i:i + size - 1], ' ')
        FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM item_words WHERE size > 0),
ahead AS (
    SELECT row_no, start,
        list(word) OVER (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
    FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS start FROM document_words)),
stretches AS (
    SELECT row_no, start, array_to_string(ten[1:size], ' ') AS passage
    FROM ahead JOIN (SELECT DISTINCT size FROM windows) ON len(ten) >= size),
hits AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT row_no, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
        FROM stretches JOIN windows USING (passage))
    GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.row_no IS NOT NULL AS contaminated
FROM document_words LEFT JOIN hits USING (row_no)
