"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_LOWER_CASE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORDS_EXPR = rf"regexp_extract_all(translate(coalesce(text, ''), {_LOWER_CASE_ARGS}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_WORDS_EXPR} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_EXPR} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[start:start + 9], ' ') FOR start IN range(1, greatest(len(words) - 8, 2))])
               AS passage
    FROM items WHERE len(words) > 0),
passages AS (
    SELECT doc, size, unnest(range(1, len(words) + 1)) AS place,
           unnest([array_to_string(words[start:start + size - 1], ' ') FOR start IN range(1, len(words) + 1)])
               AS passage
    FROM docs, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT doc, item_id, unnest(range(place, place + size)) AS word
          FROM passages JOIN windows USING (size, passage))
    GROUP BY doc)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc)"""

REPEATED_LINES_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)), {_LOWER_CASE_ARGS}) AS line_key
    FROM (SELECT doc, doc_id, unnest(range(len(lines))) AS place, unnest(lines) AS line FROM docs)),
judged AS (
    SELECT *, length(line_key) >= 10 AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY line_key) AS dropped
    FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc, doc_id"""
