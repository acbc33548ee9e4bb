-- Every set with the sorted distinct users who saved it.
WITH l AS (
  SELECT schedule_id, list_sort(list(DISTINCT user_id) FILTER (WHERE user_id IS NOT NULL)) AS ids
  FROM user_schedules GROUP BY schedule_id
)
SELECT s.schedule_id, coalesce(l.ids, CAST([] AS VARCHAR[])) AS saver_ids,
       CAST(len(coalesce(l.ids, CAST([] AS VARCHAR[]))) AS BIGINT) AS savers
FROM (SELECT DISTINCT id AS schedule_id FROM schedules) s LEFT JOIN l USING (schedule_id)
