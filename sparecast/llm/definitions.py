"""DuckDB SQL reference implementations of the corpus queries, used to test the Spark jobs."""

EXACT_DEDUP_SQL = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
    min(doc_id) OVER (PARTITION BY text) AS keep_id,
    count(*) OVER (PARTITION BY text) AS group_size,
    row_number() OVER (PARTITION BY text ORDER BY doc_id NULLS LAST) = 1 AS kept,
    sha256(text) AS text_sha256
FROM normalized
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, is_item, id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), places AS MATERIALIZED (
    SELECT * EXCLUDE (word),
        list(word) OVER (PARTITION BY serial ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT serial, is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
), windows AS (
    SELECT id AS item_id, ahead AS words FROM places WHERE is_item AND (start = 1 OR len(ahead) = 13)
), stretches AS (
    SELECT serial, start, ahead[1:width] AS words
    FROM places, (SELECT DISTINCT len(words) AS width FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT serial, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM (
        SELECT serial, item_id, unnest(range(start, start + len(words))) AS word
        FROM stretches JOIN windows USING (words)
    )
    GROUP BY serial
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts
LEFT JOIN hits USING (serial)
WHERE NOT is_item
"""

INFILL_TEXTS_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, '')) AS n,
        [('0x' || substr(sha256('1:' || doc_id), start, 8))::BIGINT FOR start IN [1, 9, 17, 25]] AS draws
    FROM documents
), cut AS (
    SELECT doc_id, text, n,
        least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low, greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high,
        CASE
            WHEN doc_id IS NULL OR n = 0 OR regexp_matches(text, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
            WHEN draws[4] % 100 < 20 THEN 'spm'
            ELSE 'psm'
        END AS form
    FROM drawn
), parts AS (
    SELECT *, '<P>' || substr(text, 1, low) AS prefix, '<M>' || substr(text, low + 1, high - low) AS middle,
        '<S>' || substr(text, high + 1) AS suffix
    FROM cut
)
SELECT doc_id, n, form,
    CASE WHEN form != 'plain' THEN low END AS prefix_chars,
    CASE WHEN form != 'plain' THEN high - low END AS middle_chars,
    sha256(
        CASE form WHEN 'psm' THEN prefix || suffix || middle WHEN 'spm' THEN suffix || prefix || middle ELSE text END
    ) AS output_sha256,
    sha256(text) AS restored_sha256
FROM parts
"""

TRAINING_TRIPLETS_SQL = """
WITH points AS (
    SELECT DISTINCT vec_id, label, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding IF isfinite(x)] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS same_label,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(anchor.vector, other.vector)]), 0)::BIGINT AS score
    FROM points AS anchor
    JOIN points AS other ON anchor.vec_id != other.vec_id
    WHERE anchor.vec_id % 50 = 0
), positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score
    FROM scored
    WHERE same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive_id,
    (row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id AS negative_id, positive_score, score AS negative_score
FROM positives
JOIN scored USING (anchor_id)
WHERE NOT same_label AND 100 * score::HUGEINT BETWEEN 50 * positive_score::HUGEINT AND 95 * positive_score::HUGEINT
QUALIFY rank <= 3
"""
