WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    FROM vectors
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x != 0]) > 0),
links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS other
    FROM usable AS a JOIN usable AS b ON a.row_no != b.row_no
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END),
reached (row_no, vec_id) AS (
    SELECT row_no, vec_id FROM vectors
    UNION
    SELECT other, vec_id FROM reached JOIN links USING (row_no))
SELECT vec_id, (SELECT count(*) FROM links WHERE links.row_no = vectors.row_no) AS n_links, component_id,
    vec_id IS NOT DISTINCT FROM component_id AS kept
FROM vectors JOIN (SELECT row_no, min(vec_id) AS component_id FROM reached GROUP BY row_no) USING (row_no)
