-- Requests and distinct clients per UTC hour, method and route template.
WITH p AS (SELECT request_id, ts, method, CASE WHEN regexp_replace(edge_ip, '^[\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') <> '' THEN regexp_replace(edge_ip, '^[\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') WHEN regexp_replace(split_part(forwarded_for, ',', 1), '^[\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') <> '' THEN regexp_replace(split_part(forwarded_for, ',', 1), '^[\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') END AS client_ip, CASE WHEN regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\-]*://') THEN regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#\\]*([^?#]*)', 1) END AS path FROM request_log),
r AS (SELECT request_id, method, client_ip, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour,
  CASE WHEN regexp_matches(path, '^/api/venues/[^/]+') THEN regexp_replace(path, '^/api/venues/[^/]+', '/api/venues/:id')
       WHEN regexp_matches(path, '^/api/artists/[^/]+') THEN regexp_replace(path, '^/api/artists/[^/]+', '/api/artists/:id')
       WHEN regexp_matches(path, '^/api/schedules/[^/]+') THEN regexp_replace(path, '^/api/schedules/[^/]+', '/api/schedules/:id')
       WHEN regexp_matches(path, '^/api/users/me/schedules/[^/]+') THEN regexp_replace(path, '^/api/users/me/schedules/[^/]+', '/api/users/me/schedules/:id')
       ELSE path END AS route FROM p)
SELECT hour, method, route, count(DISTINCT request_id) AS requests, count(DISTINCT client_ip) AS clients
FROM r GROUP BY hour, method, route
