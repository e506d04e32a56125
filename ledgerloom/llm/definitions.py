"""DuckDB reference SQL for selected corpus queries, written for clarity rather than scale."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[first:first + 4], ' ') FOR first IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 75 * (a.n + b.n - common.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
), lowest AS (
    SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN lowest USING (doc_id)
"""

FREQUENT_LINE_REMOVAL_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT row_no, doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS line_no FROM texts
), keyed AS MATERIALIZED (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), counted AS (
    SELECT line_key, line_key != '' AND count(DISTINCT doc_id) >= 10 AS frequent FROM keyed GROUP BY line_key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (frequent) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT frequent), '')) AS kept_sha256
FROM keyed JOIN counted USING (line_key)
GROUP BY row_no, doc_id
"""

SOURCE_DIVERGENCES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS MATERIALIZED (
    SELECT row_no, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
), kept AS (
    SELECT lang, term, count(*) AS overall FROM uses GROUP BY ALL HAVING count(DISTINCT row_no) >= 10
), sources AS MATERIALIZED (
    SELECT DISTINCT lang, source FROM texts
), counted AS (
    SELECT lang, source, term, overall + 2::HUGEINT AS overall, count(row_no) + 2::HUGEINT AS own
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
), shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000 * own // sum(own) OVER its_terms AS p,
        1 + 1000000000 * overall // sum(overall) OVER its_terms AS q
    FROM counted WINDOW its_terms AS (PARTITION BY lang, source)
), differences AS (
    SELECT lang, a.source, b.source AS item, (a.p - b.p) * (a.p - b.p) // (a.p + b.p) AS f
    FROM shares a JOIN shares b USING (lang, term)
    UNION ALL
    SELECT lang, a.source, b.source, 0 FROM sources a JOIN sources b USING (lang)
), parts AS (
    SELECT lang, source, 'pair' AS part, item, sum(f) AS f FROM differences WHERE item != source GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE own > 2 AND p > q
)
SELECT lang, source, part, item, f::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY f DESC, item))::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 10
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_dot_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors asking JOIN vectors other ON asking.vec_id != other.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""
