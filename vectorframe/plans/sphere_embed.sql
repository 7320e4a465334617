-- Valid vectors on the unit sphere with their relative length as a 12th cell.
WITH v AS (
    SELECT day_id, features,
        sqrt(list_reduce(list_transform(features, lambda x: x * x), lambda a, b: a + b, 0.0::DOUBLE)) AS m
    FROM load_days
    WHERE features IS NOT NULL AND len(features) = 11 AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
),
r AS (
    SELECT day_id, features, m, CASE WHEN max(m) OVER () = 0 THEN 0.0 ELSE m / max(m) OVER () END AS r FROM v
)
SELECT day_id,
    CASE WHEN m = 0 THEN list_transform(range(12), lambda i: 0.0::DOUBLE)
         ELSE list_transform(list_concat(list_transform(features, lambda x: x / m), [r]), lambda y: y / sqrt(1 + r * r))
    END AS embedded
FROM r
