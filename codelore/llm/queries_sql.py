"""Brute-force reference implementations of the exact corpus queries in DuckDB SQL."""

from codelore.llm.queries import URL_RULES

URL_VERDICTS_SQL = f"""
WITH parsed AS (
    SELECT page_id, row_number() OVER () AS row_no,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed
LEFT JOIN (VALUES {", ".join(map(repr, URL_RULES))}) rules(verdict, domain, prefix)
  ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(domain || prefix) DESC) = 1"""

# Requires a preceding `links` (one, other) CTE that holds each edge in both directions.
_REACHABLE_CTE = """
reachable(one, other) AS (
    SELECT one, other FROM links
    UNION
    SELECT reachable.one, links.other FROM reachable JOIN links ON reachable.other = links.one),
linked AS (
    SELECT one, n_links, smallest
    FROM (SELECT one, count(*) AS n_links FROM links GROUP BY one)
    JOIN (SELECT one, min(other) AS smallest FROM reachable GROUP BY one) USING (one))"""

DUPLICATE_DOCUMENTS_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle)
          WHERE a.doc_id <> b.doc_id GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one
    JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)),
{_REACHABLE_CTE}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(smallest, doc_id) AS component_id
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN linked ON one = doc_id"""

DUPLICATE_EMBEDDINGS_SQL = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a, usable b
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9),
{_REACHABLE_CTE}
SELECT vec_id, coalesce(n_links, 0) AS n_links, coalesce(smallest, vec_id) AS component_id,
       coalesce(smallest, vec_id) = vec_id AS kept
FROM embeddings LEFT JOIN linked ON one = vec_id"""

LETTER_RUNS_SQL = r"""
SELECT doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[a-z\x{C0}-\x{FF}]+')) AS word
FROM documents"""

# Requires a preceding `runs` CTE with one row per word occurrence. Words are near if their edit
# distance is 1: they differ by a single substitution or deletion.
VARIANTS_OF_RUNS_SQL = """
words AS MATERIALIZED (
    SELECT word, count(*) AS n FROM runs WHERE length(word) >= 7 GROUP BY word HAVING n >= 2),
shortened AS MATERIALIZED (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM words)),
near(word, other) AS (
    SELECT a.word, b.word FROM shortened a JOIN shortened b USING (place, rest)
    WHERE a.word <> b.word
    UNION SELECT word, rest FROM shortened
    UNION SELECT rest, word FROM shortened),
formed AS MATERIALIZED (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
           if(best_n >= 10 * n, best, NULL) AS form, if(best_n >= 10 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN (
        SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best,
               max(n) AS best_n
        FROM near JOIN words ON words.word = other GROUP BY near.word) USING (word)),
walks(word, root, onward) AS (
    SELECT word, word, form FROM formed
    UNION ALL
    SELECT walks.word, onward, form FROM walks JOIN formed ON formed.word = onward)
SELECT word, form, root, n, n_near, form_n
FROM formed JOIN walks USING (word) WHERE onward IS NULL"""

SPELLING_VARIANTS_SQL = (
    f"WITH RECURSIVE runs AS ({LETTER_RUNS_SQL}), {VARIANTS_OF_RUNS_SQL}"
)

DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, line, line_no,
           translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
          FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents))),
common AS (
    SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM (SELECT *, coalesce(doc_id <> keeper, false) AS dropped
      FROM lines LEFT JOIN common USING (key))
GROUP BY doc_id"""
