"""DuckDB queries for the parts of the corpus jobs that can be expressed in SQL."""

TEXT_STATISTICS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
positions AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts),
windows AS (
    SELECT doc_id, start, list(word) OVER ahead AS eight FROM positions
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)),
repeated AS (
    SELECT doc_id, start FROM windows WHERE len(eight) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(8) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

URL_RULE_MATCHES = """
WITH rules(rule_host, rule_path) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')),
urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY page_id, host, path
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors AS q JOIN vectors AS c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""
