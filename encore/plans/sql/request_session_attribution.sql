-- The user of the live session behind each request (token match, ts before expiry as UTC).
WITH r AS (SELECT DISTINCT ON (request_id) request_id, ts, session_token FROM request_log),
s AS (SELECT DISTINCT ON (token) token, user_id, expires_at AT TIME ZONE 'UTC' AS expires
      FROM user_sessions WHERE token IS NOT NULL ORDER BY token, expires_at DESC, id)
SELECT r.request_id, r.ts, s.user_id, s.user_id IS NOT NULL AS authorized
FROM r LEFT JOIN s ON s.token = r.session_token AND r.ts < s.expires
