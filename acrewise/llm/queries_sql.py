"""Brute-force DuckDB SQL reference implementations of the corpus queries, used by the tests."""

_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_WHITESPACE_SPLIT_WORDS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+')"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, {_WHITESPACE_SPLIT_WORDS} AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 3], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 2, 2))) AS place FROM docs)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes AS a ON one = a.doc_id JOIN sizes AS b ON other = b.doc_id
    WHERE 100 * common >= 85 * (a.size + b.size - common)
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, size AS n_shingles, min(member) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, doc_id IN (SELECT doc_id FROM held_out_ids) AS held_out,
        unnest(list_append({_WHITESPACE_SPLIT_WORDS}, ' end ')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY ALL
), totals AS (
    SELECT sum(n)::BIGINT AS train_tokens, sum(n) + (count(*) + 1) / 2 AS mass FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
    sum(log10((coalesce(n, 0) + 0.5) / mass)) AS base_score
FROM totals, tokens LEFT JOIN counts USING (token) GROUP BY ALL
"""

CONTAMINATION = f"""
WITH docs AS (
    SELECT row_number() OVER () AS row_no, doc_id, {_PLAIN_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, {_PLAIN_WORDS} AS words, least(len(words), 10) AS width FROM benchmark
), windows AS (
    SELECT item_id, width, words[place:place + width - 1] AS passage
    FROM items, unnest(range(1, len(words) - width + 2)) AS places(place)
    WHERE width > 0
), passages AS (
    SELECT row_no, place, words[place:place + width - 1] AS passage
    FROM docs, (SELECT DISTINCT width FROM windows),
        unnest(range(1, len(words) - width + 2)) AS places(place)
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit,
        list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
    FROM passages JOIN windows USING (passage), unnest(range(place, place + width)) AS w(word_no)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
"""
