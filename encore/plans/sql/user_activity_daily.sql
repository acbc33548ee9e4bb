-- Requests, first and last time per signed-in user and UTC day.
WITH s AS (SELECT DISTINCT ON (token) token, user_id, expires_at AT TIME ZONE 'UTC' AS expires
           FROM user_sessions WHERE token IS NOT NULL ORDER BY token, expires_at DESC, id),
a AS (SELECT r.request_id, r.ts, s.user_id FROM request_log r JOIN s ON s.token = r.session_token AND r.ts < s.expires)
SELECT user_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT request_id) AS requests,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM a WHERE user_id IS NOT NULL GROUP BY user_id, day
