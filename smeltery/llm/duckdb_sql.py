"""Brute-force DuckDB versions of the corpus queries expressible in SQL, used as reference results in tests."""

from smeltery.llm.quality_rules import STOP_WORDS

_WORD = r"'[^\x20\x09-\x0D]+'"
_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_WORD}) AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([concat_ws(' ', words[i], words[i + 1]) FOR i IN range(1, greatest(len(words), 2))])
        AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

QUALITY_VERDICTS = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents),
phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
        unnest([concat_ws(' ', words[i], words[i + 1], words[i + 2]) FOR i IN range(1, len(words) - 1)]) AS phrase
    FROM split),
repeated AS (FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([start, start + 1, start + 2]) AS place FROM repeated) GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words, len(lines) AS n_lines,
        len(regexp_extract_all(body, '\\p{{Lu}}')) AS n_capitals,
        len([word FOR word IN words IF lower(word) IN {tuple(sorted(STOP_WORDS))}]) AS n_stop_words
    FROM split LEFT JOIN covered USING (doc_id)),
judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 50, 'too_short', NULL),
        if(2 * n_repeat_words > n_words, 'repeated_phrases', NULL),
        if(word_chars NOT BETWEEN 3 * n_words AND 12 * n_words, 'odd_word_length', NULL),
        if(10 * n_symbols > n_words, 'many_symbols', NULL),
        if(10 * n_capitals > 3 * word_chars, 'many_capitals', NULL),
        if(20 * n_stop_words < n_words, 'few_stop_words', NULL),
        if(5 * n_dup_lines > 2 * n_lines, 'repeated_lines', NULL),
        if(n_words < 3 * n_lines, 'short_lines', NULL)) AS broken_rules
    FROM measured)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, broken_rules = '' AS kept, broken_rules
FROM judged
"""

NEAREST_EMBEDDINGS = """
WITH steps AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM steps q JOIN steps c ON q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""

ARCHIVED_PAGES = """
WITH stored AS (
    SELECT page_id, coalesce(html, '') AS payload,
        if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to, NULL::VARCHAR AS error
FROM stored
"""
