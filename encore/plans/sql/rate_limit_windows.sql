-- Client addresses with more than 20 distinct requests in a 60-second epoch-aligned window.
WITH c AS (SELECT request_id, ts, CASE WHEN regexp_replace(edge_ip, '^[\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') <> '' THEN regexp_replace(edge_ip, '^[\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') WHEN regexp_replace(split_part(forwarded_for, ',', 1), '^[\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') <> '' THEN regexp_replace(split_part(forwarded_for, ',', 1), '^[\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') END AS client_ip FROM request_log),
w AS (SELECT client_ip, to_timestamp(floor(epoch(ts) / 60) * 60) AS window_start, count(DISTINCT request_id) AS requests
      FROM c WHERE client_ip IS NOT NULL GROUP BY client_ip, window_start)
SELECT client_ip, window_start, window_start + INTERVAL 60 SECOND AS window_end, requests FROM w WHERE requests > 20
