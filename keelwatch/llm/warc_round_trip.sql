WITH payloads AS (
  SELECT page_id, coalesce(html, '') AS payload FROM pages
), records AS (
  SELECT page_id, strlen(payload) AS payload_bytes,
    CAST(CAST(unhex(sha1(payload)) AS BIT) AS VARCHAR) AS bits,
    max(page_id) OVER (PARTITION BY payload) AS response
  FROM payloads
)
SELECT page_id, payload_bytes,
  -- Base32 writes one of these characters for every five bits.
  array_to_string([
    substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', CAST('0b' || substr(bits, place, 5) AS INTEGER) + 1, 1)
    FOR place IN range(1, 160, 5)], '') AS payload_digest,
  CASE WHEN page_id = response THEN 'response' ELSE 'revisit' END AS record_type,
  nullif(response, page_id) AS refers_to
FROM records
