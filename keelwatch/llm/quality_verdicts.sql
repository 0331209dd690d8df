WITH words AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), word_counts AS (
  SELECT doc_id, count(*) AS found, sum(length(word)) AS chars FROM words GROUP BY doc_id
), triples AS (
  SELECT doc_id, place,
    word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS triple
  FROM words
  WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
  SELECT doc_id, count(DISTINCT place + step) AS found
  FROM (FROM triples QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1), range(3) t(step)
  GROUP BY doc_id
), lines AS (
  SELECT *, regexp_replace(
    trim(regexp_replace(lower(line), '[\x20\x09-\x0D]+', ' ', 'g'), ' '), '[0-9]+', '0', 'g') AS normal
  FROM (SELECT doc_id, source, md5(text) AS content, unnest(string_split(text, chr(10))) AS line
        FROM documents)
  WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), counted_lines AS (
  SELECT doc_id, line,
    count(DISTINCT content) OVER (PARTITION BY source, normal) AS holders,
    count(DISTINCT content) OVER (PARTITION BY source) AS host_documents
  FROM lines
), line_counts AS (
  SELECT doc_id, count(*) - count(DISTINCT line) AS repeated,
    count(*) FILTER (boilerplate) AS removed,
    sum(length(line) + 1) FILTER (boilerplate) AS removed_chars
  FROM (SELECT *, holders > 20 OR (holders >= 5 AND 100 * holders > 2 * host_documents) AS boilerplate
        FROM counted_lines)
  GROUP BY doc_id
)
SELECT doc_id,
  coalesce(word_counts.found, 0) AS n_words,
  CAST(coalesce(word_counts.chars, 0) AS BIGINT) AS word_chars,
  len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
  coalesce(repeated, 0) AS n_dup_lines,
  coalesce(repeats.found, 0) AS n_repeat_words,
  n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
  NOT base_failed AND 100 * (length(text) - coalesce(removed_chars, 0)) >= 30 * length(text) AS kept,
  coalesce(removed, 0) AS n_removed_lines
FROM documents
LEFT JOIN word_counts USING (doc_id)
LEFT JOIN repeats USING (doc_id)
LEFT JOIN line_counts USING (doc_id)
