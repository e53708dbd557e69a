WITH pieces AS MATERIALIZED (
    SELECT row_number() OVER () AS piece_no, lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^.,;:!?\x0A-\x0D]+')) AS piece
        FROM documents)),
sizes AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
starts AS (
    SELECT lang, list(word) OVER (PARTITION BY piece_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS ahead
    FROM (SELECT piece_no, lang, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM pieces)),
frequent AS MATERIALIZED (
    SELECT lang, ahead[:size] AS phrase, count(*) AS f
    FROM starts JOIN range(1, 5) AS lengths (size) ON size <= len(ahead)
    GROUP BY ALL
    HAVING f >= 30),
covered AS (
    SELECT part.lang, part.phrase
    FROM frequent AS longer, (VALUES (1, 2), (2, 3), (3, 4), (1, 3), (2, 4)) AS spans (low, high), frequent AS part
    WHERE high <= len(longer.phrase) AND high - low + 1 < len(longer.phrase)
        AND part.lang = longer.lang AND part.phrase = longer.phrase[low:high] AND 100 * longer.f >= 80 * part.f),
cuts AS (
    SELECT lang, phrase, f AS a, unnest(range(1, len(phrase))) AS k
    FROM frequent ANTI JOIN covered USING (lang, phrase)),
weakest AS (
    SELECT cuts.lang, array_to_string(cuts.phrase, ' ') AS phrase, a, head.f AS l, tail.f AS r,
        (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM cuts
    JOIN frequent AS head ON head.lang = cuts.lang AND head.phrase = cuts.phrase[:k]
    JOIN frequent AS tail ON tail.lang = cuts.lang AND tail.phrase = cuts.phrase[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest JOIN sizes USING (lang)
QUALIFY rank <= 2000
