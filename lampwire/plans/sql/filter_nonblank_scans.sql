SELECT scan_id, content
FROM qr_scans
WHERE content IS NOT NULL
  AND regexp_matches(content, '[^\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]')
