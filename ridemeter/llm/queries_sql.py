"""DuckDB reference implementations of the corpus queries expressible in SQL, used to verify results in tests."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_CONTENT_LINES = r"""
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY line_no) AS place
    FROM (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare FROM lines)
    WHERE bare <> ''"""

TEXTS_WITHOUT_REPEATED_LINES = f"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) - 1 AS line_no, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
content AS ({_CONTENT_LINES}),
repeats AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, place, [bare, lead(bare) OVER own, lead(bare, 2) OVER own] AS passage
        FROM content WINDOW own AS (PARTITION BY doc_id ORDER BY place))
    WHERE passage[3] IS NOT NULL QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1),
spans AS (
    SELECT doc_id, min(line_no)::INTEGER AS first_line, max(line_no)::INTEGER AS last_line
    FROM (
        SELECT doc_id, line_no, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS island
        FROM content SEMI JOIN (SELECT doc_id, place + unnest([0, 1, 2]) AS place FROM repeats) USING (doc_id, place))
    GROUP BY doc_id, island),
removed AS (
    SELECT doc_id, sum(last_line - first_line + 1)::BIGINT AS n_lines,
        list(struct_pack(first_line, last_line) ORDER BY first_line) AS ranges
    FROM spans GROUP BY doc_id),
remaining AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY line_no) AS rest
    FROM lines ANTI JOIN spans ON lines.doc_id = spans.doc_id AND line_no BETWEEN first_line AND last_line
    GROUP BY doc_id)
SELECT doc_id, CASE WHEN n_lines > 0 THEN coalesce(rest, '') ELSE text END AS text,
    coalesce(n_lines, 0) AS n_lines_removed, coalesce(ranges, []) AS removed_spans
FROM documents LEFT JOIN removed USING (doc_id) LEFT JOIN remaining USING (doc_id)"""

# The leading columns of the quality rule results, which don't depend on the reference histograms.
BASE_QUALITY_MEASURES = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_EXPR} AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, start, string_agg(word, ' ') OVER eight AS passage
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS start, unnest(words) AS word FROM texts)
    WINDOW eight AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS repeated
    FROM (
        SELECT doc_id, start + unnest(range(8)) AS place
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id::BIGINT AS vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id WHERE query.vec_id % 20 = 0)
QUALIFY rank <= 20"""
