-- Each venue's first 100 published sets by start, then id.
SELECT venue_id, id AS schedule_id, starts_at, CAST(rank AS INTEGER) AS rank
FROM (SELECT venue_id, id, starts_at, row_number() OVER (PARTITION BY venue_id ORDER BY starts_at, id) AS rank
      FROM schedules WHERE is_published)
WHERE rank <= 100
