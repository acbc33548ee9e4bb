-- Requests of one address belong to one visit while at most 30 minutes pass between them.
WITH requests AS (
    SELECT DISTINCT ON (request_id) request_id, ts, method,
           coalesce(nullif(trim(edge_ip), ''), nullif(trim(split_part(forwarded_for, ',', 1)), '')) AS client_ip,
           regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS path
    FROM request_log
),
marked AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM requests WHERE client_ip IS NOT NULL WINDOW w AS (PARTITION BY client_ip ORDER BY ts, request_id)
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY client_ip ORDER BY ts, request_id) AS visit FROM marked)
SELECT client_ip, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS requests,
       arg_min(path, (ts, request_id)) AS first_path, arg_max(path, (ts, request_id)) AS last_path,
       count(*) FILTER (method = 'POST' AND path = '/api/users/me/schedules') AS saves
FROM numbered GROUP BY client_ip, visit
