-- Box-plot figures of player counts per category.
WITH v AS (
    SELECT category, player_count::DOUBLE AS x
    FROM snapshot_history
    WHERE app_id IS NOT NULL AND "timestamp" IS NOT NULL AND category IS NOT NULL AND player_count IS NOT NULL
),
q AS (
    SELECT category, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3
    FROM v GROUP BY category
)
SELECT q.category, any_value(n) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       any_value(q3 - q1) AS iqr,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v JOIN q USING (category)
GROUP BY q.category
