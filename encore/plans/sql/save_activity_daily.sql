-- Saves per UTC creation day, distinct savers and the most-saved set's share.
WITH s AS (SELECT *, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day FROM user_schedules),
per AS (SELECT day, schedule_id, count(*) AS n FROM s GROUP BY day, schedule_id),
t AS (SELECT day, max(n) AS top, sum(n) AS saves FROM per GROUP BY day),
u AS (SELECT day, count(DISTINCT user_id) AS users FROM s GROUP BY day)
SELECT t.day, CAST(t.saves AS BIGINT) AS saves, u.users, t.top / t.saves AS top_share
FROM t JOIN u USING (day)
