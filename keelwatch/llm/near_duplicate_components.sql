WITH RECURSIVE worded AS (
  SELECT doc_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents
), placed AS (
  SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM worded
), shingles AS (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five_words AS shingle
  FROM placed
  WINDOW five_words AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
  QUALIFY place = 1 OR place + 4 <= n_words
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles
  FROM documents LEFT JOIN shingles USING (doc_id)
  GROUP BY doc_id
), sized AS (
  SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS MATERIALIZED (
  SELECT one.doc_id, other.doc_id AS linked
  FROM sized one JOIN sized other USING (shingle)
  GROUP BY one.doc_id, one.n_shingles, other.doc_id, other.n_shingles
  HAVING 100 * count(*) >= 80 * (one.n_shingles + other.n_shingles - count(*))
), reachable AS (
  SELECT doc_id, doc_id AS reached FROM documents
  UNION
  SELECT reachable.doc_id, linked FROM reachable JOIN links ON reached = links.doc_id
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
