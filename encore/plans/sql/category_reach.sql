-- Categories with all that their parent pointers reach from below, then distinct counts.
WITH RECURSIVE categories AS (SELECT id, parent_id FROM taxonomy WHERE kind = 'category'),
covered(category_id, id) AS (
    SELECT id, id FROM categories
    UNION
    SELECT p.id, c.id FROM covered c JOIN categories a ON a.id = c.category_id JOIN categories p ON p.id = a.parent_id
),
artist_links AS (SELECT * FROM catalog_links WHERE kind = 'artist_category' AND owner_id IN (SELECT id FROM artists WHERE is_published)),
set_links AS (SELECT * FROM catalog_links WHERE kind = 'schedule_category' AND owner_id IN (SELECT id FROM schedules WHERE is_published))
SELECT category_id,
       (SELECT count(DISTINCT id) FROM covered c WHERE c.category_id = t.category_id) AS covered,
       (SELECT count(DISTINCT owner_id) FROM covered c JOIN artist_links l ON l.other_id = c.id WHERE c.category_id = t.category_id) AS artists,
       (SELECT count(DISTINCT owner_id) FROM covered c JOIN set_links l ON l.other_id = c.id WHERE c.category_id = t.category_id) AS sets,
       (SELECT count(DISTINCT user_id) FROM covered c JOIN set_links l ON l.other_id = c.id
          JOIN user_schedules u ON u.schedule_id = l.owner_id WHERE c.category_id = t.category_id) AS savers
FROM (SELECT DISTINCT category_id FROM covered) t
