-- Every venue with its outline points in order.
SELECT v.id AS venue_id, coalesce(points, []) AS points
FROM venues v LEFT JOIN (
    SELECT owner_id, list({'point_order': point_order, 'latitude': latitude, 'longitude': longitude}
                          ORDER BY point_order NULLS LAST, other_id) AS points
    FROM catalog_links WHERE kind = 'venue_point' GROUP BY 1
) p ON p.owner_id = v.id
