WITH scans AS (
  SELECT *, coalesce(epoch_us(scanned_at) - epoch_us(lag(scanned_at) OVER w) > 3000000, true) AS starts
  FROM qr_scans WHERE content IS NOT NULL WINDOW w AS (PARTITION BY device_id, content ORDER BY scanned_at, scan_id)),
scan_runs AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY device_id, content ORDER BY scanned_at, scan_id) AS run FROM scans),
posts AS (
  SELECT *, coalesce(epoch_us(received_at) - epoch_us(lag(received_at) OVER w) > 3000000, true) AS starts
  FROM web_requests WINDOW w AS (PARTITION BY session_id, device_id, topic, light, content ORDER BY received_at, request_id)),
post_runs AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY session_id, device_id, topic, light, content
                                                           ORDER BY received_at, request_id) AS run FROM posts)
SELECT 'scan' AS kind, arg_min(scan_id, (scanned_at, scan_id)) AS id, device_id, content, min(scanned_at) AS first_at,
       max(scanned_at) AS last_at, count(*) AS times
FROM scan_runs GROUP BY device_id, content, run
UNION ALL
SELECT 'web', arg_min(request_id, (received_at, request_id)), device_id, content, min(received_at), max(received_at), count(*)
FROM post_runs GROUP BY session_id, device_id, topic, light, content, run
