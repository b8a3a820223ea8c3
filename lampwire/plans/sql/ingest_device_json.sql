WITH t AS (
  SELECT landing_id, device_id, received_at, payload,
         CASE WHEN payload IS NOT NULL THEN try(decode(payload)) END AS txt
  FROM device_messages WHERE device_topic = 'qr-code-read-topic'),
p AS (SELECT *, coalesce(json_valid(txt) AND json_type(CASE WHEN json_valid(txt) THEN txt END) = 'OBJECT'
      AND NOT regexp_matches(regexp_replace(txt, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                             ',[ \t\n\r]*[}\]]|NaN|Infinity'), false) AS ok FROM t)
SELECT landing_id, device_id, received_at,
       json_extract_string(CASE WHEN ok THEN txt END, '$.source') AS source,
       json_extract_string(CASE WHEN ok THEN txt END, '$.light') AS light,
       json_extract_string(CASE WHEN ok THEN txt END, '$.content') AS content,
       CASE WHEN payload IS NULL THEN 'null_payload' WHEN txt IS NULL THEN 'invalid_utf8'
            WHEN NOT ok THEN 'not_json' END AS error
FROM p
