WITH r AS (
  SELECT w.*, dt.topic AS declared
  FROM web_requests w LEFT JOIN (SELECT DISTINCT topic FROM declared_topics) dt ON w.topic = dt.topic),
p AS (
  SELECT request_id, topic, light, 'no_topic' AS problem FROM r WHERE topic IS NULL OR topic = ''
  UNION ALL SELECT request_id, topic, light, 'undeclared_topic' FROM r WHERE topic <> '' AND declared IS NULL
  UNION ALL SELECT request_id, topic, light, 'unknown_light' FROM r
    WHERE light IS NOT NULL AND light NOT IN ('acende', 'apaga', 'pisca')
  UNION ALL SELECT request_id, topic, light, 'empty_save' FROM r
    WHERE topic IN ('save-data-db-topic', 'save-data-dp-topic')
      AND NOT coalesce(regexp_matches(content, '[^\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]'), false))
SELECT request_id, problem, topic, light FROM p
