"""Naive DuckDB implementations of the corpus queries that can be expressed in SQL. Only suitable for small tables."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_TERM_PATTERN = r"'[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

REPEATED_PASSAGE_REMOVALS = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, if(place + 34 <= n, string_agg(word, ' ') OVER ahead, NULL) AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS is_repeated FROM windows),
marked AS (
    SELECT *, bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

WORD_PAIR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE lowered AS (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS text FROM documents),
split AS (SELECT doc_id, regexp_extract_all(text, {_WORD_PATTERN}) AS words FROM lowered),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER (PARTITION BY doc_id ORDER BY place)) AS shingle
    FROM placed QUALIFY place < n OR n = 1
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 80 * (x.n_shingles + y.n_shingles - n)
),
reach AS (SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

BENCHMARK_SEARCH_RESULTS = f"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark
),
terms AS (SELECT doc_id, item_id, unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_TERM_PATTERN})) AS term FROM texts),
counts AS (SELECT doc_id, term, count(*) AS tf FROM terms WHERE doc_id IS NOT NULL GROUP BY ALL),
corpus AS (SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS all_terms FROM counts),
lengths AS (SELECT doc_id, 50 + 50 * sum(tf) * min(documents) // min(all_terms) AS m FROM counts, corpus GROUP BY ALL),
weights AS (
    SELECT term, floor(1000 * ln((2 * min(documents) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, corpus GROUP BY ALL
),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, term FROM terms WHERE doc_id IS NULL)
    JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id) GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""
