WITH scans AS (
  SELECT *, coalesce(epoch_us(scanned_at) - epoch_us(lag(scanned_at) OVER w) > 3000000, true) AS starts
  FROM qr_scans WHERE content IS NOT NULL WINDOW w AS (PARTITION BY device_id, content ORDER BY scanned_at, scan_id)),
scan_runs AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY device_id, content ORDER BY scanned_at, scan_id) AS run FROM scans),
reads AS (
  SELECT device_id, content, min(scanned_at) AS first_at FROM scan_runs
  WHERE content IS NOT NULL
  AND regexp_matches(content, '[^\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]') GROUP BY device_id, content, run),
days AS (SELECT content, device_id, count(DISTINCT CAST(first_at AS DATE)) AS days FROM reads GROUP BY content, device_id)
SELECT r.content, count(*) AS reads, count(DISTINCT r.device_id) AS devices,
       count(DISTINCT CASE WHEN d.days > 1 THEN r.device_id END) AS returning_devices, min(first_at) AS first_read_at, max(first_at) AS last_read_at
FROM reads r JOIN days d ON d.content = r.content AND d.device_id = r.device_id GROUP BY r.content
