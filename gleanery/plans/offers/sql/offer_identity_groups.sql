WITH RECURSIVE offers AS {{tyre_offers}},
codes AS (
    SELECT line_id, [ean] AS code FROM offers WHERE ean <> ''
    UNION ALL SELECT line_id, [brand, sku] FROM offers WHERE sku <> ''
),
spokes AS (SELECT line_id, min(line_id) OVER (PARTITION BY code) AS hub FROM codes),
links AS (SELECT line_id, hub AS other FROM spokes UNION SELECT hub, line_id FROM spokes),
reach(line_id, origin) AS (
    SELECT line_id, line_id FROM offers
    UNION SELECT other, origin FROM reach JOIN links USING (line_id) WHERE origin < other
)
SELECT line_id, group_id, count(*) OVER (PARTITION BY group_id) AS n_offers
FROM (SELECT line_id, min(origin) AS group_id FROM reach GROUP BY ALL)
