"""Naive DuckDB SQL reference implementations of ``queries``, for tests on small tables."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_WORDS = f"regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN})"
_LOWER_CASE = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

_NUMBERED_WORDS = f"""
SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
FROM (SELECT doc_id, {_WORDS} AS words FROM documents)"""


def _ngram_sql(length: int) -> str:
    frame = f"ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING"
    return f"string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place {frame})"


def _covered_by_window_sql(flag_column: str, length: int) -> str:
    frame = f"ROWS BETWEEN {length - 1} PRECEDING AND CURRENT ROW"
    return f"bool_or({flag_column}) OVER (PARTITION BY doc_id ORDER BY place {frame})"


DOCUMENT_QUALITY = rf"""
WITH windows AS (SELECT *, {_ngram_sql(3)} AS phrase FROM ({_NUMBERED_WORDS})),
repeats AS (
    SELECT *, place + 2 <= n AND count(*) OVER (PARTITION BY doc_id, phrase) > 1 AS is_repeat
    FROM windows
),
by_words AS (
    SELECT doc_id, count(*) AS n, sum(length(word)) AS chars, count_if(covered) AS repeated
    FROM (SELECT *, {_covered_by_window_sql("is_repeat", 3)} AS covered FROM repeats)
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, coalesce(n, 0) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
        coalesce(repeated, 0)::BIGINT AS n_repeat_words, coalesce(text, '') AS whole,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(whole, '\p{{Lu}}')) AS n_capitals,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines
    FROM documents LEFT JOIN by_words USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed AND 2 * n_dup_lines <= len(lines) AND 10 * n_symbols <= n_words
        AND 2 * n_capitals <= word_chars
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM measured"""

COMMON_LINES = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_LOWER_CASE}
    ) AS line_key
    FROM lines
),
judged AS (
    SELECT *, line_key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS goes
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count_if(goes)::BIGINT AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, translate(phrase, {_LOWER_CASE}) AS shingle
    FROM (SELECT *, {_ngram_sql(5)} AS phrase FROM ({_NUMBERED_WORDS}))
    WHERE place = 1 OR place + 4 <= n
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
),
reach(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON target = one
)
SELECT doc_id, n_shingles, min(target) AS component_id
FROM reach JOIN sizes USING (doc_id) GROUP BY ALL"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS whole FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.whole, c.whole)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5"""

REPEATED_PASSAGES = f"""
WITH windows AS (SELECT *, {_ngram_sql(20)} AS phrase FROM ({_NUMBERED_WORDS})),
repeats AS (
    SELECT *, place + 19 <= n
        AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS is_later
    FROM windows
),
judged AS (SELECT *, {_covered_by_window_sql("is_later", 20)} AS goes FROM repeats)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""
