-- Each valid vector's length relative to the longest over both splits.
WITH v AS (
    SELECT day_id,
        sqrt(list_reduce(list_transform(features, lambda x: x * x), lambda a, b: a + b, 0.0::DOUBLE)) AS m
    FROM load_days
    WHERE features IS NOT NULL AND len(features) = 11 AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
)
SELECT day_id, m, CASE WHEN max(m) OVER () = 0 THEN 0.0 ELSE m / max(m) OVER () END AS r
FROM v
