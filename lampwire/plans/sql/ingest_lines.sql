WITH d AS (
  SELECT doc_id, regexp_replace(text, '(\r\n|\r|\n)$', '') AS body FROM documents
  WHERE text IS NOT NULL AND text <> ''),
l AS (
  SELECT doc_id, unnest(regexp_split_to_array(body, '\r\n|\r|\n')) AS value,
         unnest(range(1, len(regexp_split_to_array(body, '\r\n|\r|\n')) + 1)) AS line_no
  FROM d)
SELECT doc_id, CAST(line_no AS INTEGER) AS line_no, 'connect-test' AS topic, value FROM l
