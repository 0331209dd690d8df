WITH texts AS (
  SELECT false AS is_item, doc_id AS id, NULL AS item_id, text FROM documents
  UNION ALL
  SELECT true, row_number() OVER (), CAST(item_id AS VARCHAR), text FROM benchmark
), worded AS MATERIALIZED (
  SELECT is_item, id, item_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts
), placed AS (
  SELECT is_item, id, item_id, len(words) AS n_words,
    unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM worded
), widths AS (
  SELECT DISTINCT least(n_words, 10) AS width FROM placed WHERE is_item
), windows AS (
  SELECT *, string_agg(word, ' ') OVER (
    PARTITION BY is_item, id, width ORDER BY place
    ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS phrase
  FROM placed, widths
  QUALIFY place + width - 1 <= n_words
), hits AS (
  SELECT doc.id, item.item_id, unnest(range(doc.place, doc.place + doc.width)) AS place
  FROM windows doc JOIN windows item USING (phrase)
  WHERE NOT doc.is_item AND item.is_item AND item.width = least(item.n_words, 10)
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
  count(DISTINCT hits.item_id) AS n_items,
  sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
  count(place) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id, len(words)
