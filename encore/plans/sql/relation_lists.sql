-- Nested relations of artists and venues; links to missing rows are left out.
WITH nodes AS (
    SELECT t.kind, t.id, t.position, {
        'id': t.id, 'name': t.name,
        'parent_id': (SELECT any_value(p.id) FROM taxonomy p WHERE p.kind = t.kind AND p.id = t.parent_id),
        'child_ids': coalesce((SELECT list(c.id ORDER BY c.id) FROM taxonomy c WHERE c.kind = t.kind AND c.parent_id = t.id), [])
    } AS node FROM taxonomy t
),
terms AS (
    SELECT l.owner_id AS id, l.kind, list(node ORDER BY position NULLS LAST, nodes.id) AS nodes
    FROM catalog_links l JOIN nodes ON nodes.id = l.other_id AND l.kind = 'artist_' || nodes.kind GROUP BY ALL
),
relations AS (
    SELECT 'venue' AS entity, owner_id AS id, relation_type, other_id FROM catalog_links
    WHERE kind = 'venue_artist' AND other_id IN (SELECT id FROM artists)
    UNION SELECT 'artist', other_id, relation_type, owner_id FROM catalog_links
    WHERE kind = 'venue_artist' AND owner_id IN (SELECT id FROM venues)
),
neighbours AS (
    SELECT owner_id AS id, 'child' AS side, other_id FROM catalog_links WHERE kind = 'venue_child' AND other_id IN (SELECT id FROM venues)
    UNION SELECT other_id, 'parent', owner_id FROM catalog_links WHERE kind = 'venue_child' AND owner_id IN (SELECT id FROM venues)
),
entities AS (SELECT 'artist' AS entity, id FROM artists UNION ALL SELECT 'venue', id FROM venues)
SELECT e.entity, e.id,
       coalesce((SELECT any_value(nodes) FROM terms WHERE e.entity = 'artist' AND terms.id = e.id AND kind = 'artist_genre'), []) AS genres,
       coalesce((SELECT any_value(nodes) FROM terms WHERE e.entity = 'artist' AND terms.id = e.id AND kind = 'artist_category'), []) AS categories,
       coalesce((SELECT list({'relation_type': relation_type, 'other_id': other_id} ORDER BY relation_type, other_id)
                 FROM relations r WHERE r.entity = e.entity AND r.id = e.id), []) AS relations,
       coalesce((SELECT list(other_id ORDER BY other_id) FROM neighbours n WHERE e.entity = 'venue' AND n.id = e.id AND side = 'parent'), []) AS parent_ids,
       coalesce((SELECT list(other_id ORDER BY other_id) FROM neighbours n WHERE e.entity = 'venue' AND n.id = e.id AND side = 'child'), []) AS child_ids
FROM entities e
