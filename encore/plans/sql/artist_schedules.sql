-- Every artist with the sorted distinct sets linked to them.
WITH l AS (
  SELECT artist_id, list_sort(list(DISTINCT schedule_id) FILTER (WHERE schedule_id IS NOT NULL)) AS ids
  FROM schedule_artists GROUP BY artist_id
)
SELECT a.artist_id, coalesce(l.ids, CAST([] AS VARCHAR[])) AS schedule_ids,
       CAST(len(coalesce(l.ids, CAST([] AS VARCHAR[]))) AS BIGINT) AS sets
FROM (SELECT DISTINCT id AS artist_id FROM artists) a LEFT JOIN l USING (artist_id)
