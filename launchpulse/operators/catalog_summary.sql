-- Catalog rows per category with overall distinct ids and collection count.
SELECT category, count(*) AS listed_ids,
       (SELECT count(DISTINCT app_id) FROM game_catalog) AS distinct_ids_total,
       (SELECT count(DISTINCT strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%d-%H-%M'))
        FROM snapshot_history WHERE app_id IS NOT NULL AND "timestamp" IS NOT NULL) AS collections_total
FROM game_catalog
GROUP BY category
