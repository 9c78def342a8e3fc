"""Reference SQL for tests, covering the parts of the corpus queries that DuckDB can express."""

import string

_LOWER = (
    f"translate({{}}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')".format
)
_TEXT = _LOWER("coalesce(text, '')")
_WORDS = rf"regexp_extract_all({_TEXT}, '[^\x20\x09-\x0D]+')"

NEAR_DUPLICATE_DOCUMENTS = f"""
    WITH RECURSIVE shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, unnest(list_transform(
                   generate_series(1, greatest(len(words) - 4, 1)),
                   lambda first: array_to_string(words[first : first + 4], ' '))) AS shingle
        FROM (SELECT doc_id, {_WORDS} AS words FROM documents) WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY 1),
    links AS MATERIALIZED (
        SELECT a, b
        FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
              FROM shingles x JOIN shingles y USING (shingle) GROUP BY 1, 2)
        JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * common >= 80 * (x.size + y.size - common)),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
    SELECT doc_id, coalesce(min(size), 0) AS n_shingles, min(other) AS component_id
    FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY 1"""

# Requires a ``folds`` table (doc_id, held_out), since DuckDB has no CRC-32 function.
UNIGRAM_SCORES = f"""
    WITH tokens AS MATERIALIZED (
        SELECT doc_id, held_out, unnest(list_append({_WORDS}, ' end ')) AS token
        FROM documents JOIN folds USING (doc_id)),
    counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY 1),
    totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS total, count(*) AS kinds FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, total AS train_tokens,
           sum(log10((coalesce(seen, 0) + 1) / (total + kinds + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, total"""

URL_RULE_VERDICTS = f"""
    WITH rules(verdict, domain, prefix) AS (
        VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
               ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'),
               ('block', 'com', '/de/'))
    SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule,
           arg_max(verdict, length(domain || prefix)) AS verdict
    FROM (SELECT page_id, {_LOWER("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
                 regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path FROM pages)
    LEFT JOIN rules ON (host = domain OR host LIKE '%.' || domain) AND starts_with(path, prefix)
    GROUP BY 1, 2, 3"""

LICENSE_MENTIONS = rf"""
    WITH texts AS MATERIALIZED (
        SELECT doc_id, regexp_extract_all({_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents),
    places AS (
        SELECT doc_id, unnest(range(len(words))) AS start,
               unnest(list_transform(words, lambda word, n: CASE
                   WHEN words[n : n + 3] = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
                   WHEN words[n : n + 1] = ['apache', 'license'] THEN 'apache'
                   WHEN words[n : n + 1] = ['cc', 'by'] THEN 'cc-by'
                   WHEN words[n : n + 1] = ['mit', 'license'] THEN 'mit' END)) AS label
        FROM texts)
    SELECT doc_id, n_words, count(label) AS n_base, min(start) AS first_word,
           max(start) AS last_word,
           coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM (SELECT doc_id, len(words) AS n_words FROM texts)
    LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id) GROUP BY 1, 2"""
