WITH d AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value, device_id
  FROM bus_records
  WHERE topic IN ('qr-code-content-topic', 'source-db-topic', 'save-data-db-topic',
                  'source-light-topic', 'light-control-topic')),
e AS (
  SELECT *, topic || ':' || "partition" || ':' || "offset" AS msg_id,
         list_position(['qr-code-content-topic', 'source-db-topic', 'save-data-db-topic', 'source-light-topic', 'light-control-topic'], topic) AS pos,
         CASE WHEN json_valid(value) THEN value END AS jv,
         coalesce(json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
      AND NOT regexp_matches(regexp_replace(value, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                             ',[ \t\n\r]*[}\]]|NaN|Infinity'), false) AS is_obj
  FROM d),
light AS (
  -- light-control value: the strict redaction of entries before hop three (valid only for
  -- objects without repeated keys), the entry value itself otherwise
  SELECT msg_id, device_id, "timestamp", "offset",
         CASE WHEN pos <= 3 THEN is_obj AND len(json_keys(jv)) = len(list_distinct(json_keys(jv))) ELSE is_obj END AS ok,
         json_extract_string(jv, '$.source') AS src, json_extract_string(jv, '$.light') AS lt
  FROM e),
actions AS (
  SELECT msg_id, device_id, "timestamp", "offset",
         CASE WHEN ok AND src IS NOT NULL AND lt IS NOT NULL THEN src END AS source,
         CASE WHEN ok AND src IS NOT NULL AND lt IS NOT NULL THEN lt END AS light,
         CASE WHEN ok AND src IS NOT NULL AND lt IS NOT NULL THEN
           CASE lt WHEN 'acende' THEN 'on' WHEN 'apaga' THEN 'off' WHEN 'pisca' THEN 'blink' ELSE 'none' END
         END AS action,
         CASE WHEN NOT ok THEN 'not_json' WHEN src IS NULL OR lt IS NULL THEN 'missing_field' END AS error
  FROM light)
SELECT msg_id, device_id, "timestamp", "offset", source, light, action, error FROM actions
