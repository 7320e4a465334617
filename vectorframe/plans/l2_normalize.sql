-- Valid vectors divided by their Euclidean length; zero vectors stay zero.
WITH v AS (
    SELECT day_id, features,
        sqrt(list_reduce(list_transform(features, lambda x: x * x), lambda a, b: a + b, 0.0::DOUBLE)) AS m
    FROM load_days
    WHERE features IS NOT NULL AND len(features) = 11 AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
)
SELECT day_id,
    CASE WHEN m = 0 THEN list_transform(features, lambda x: 0.0::DOUBLE)
         ELSE list_transform(features, lambda x: x / m) END AS unit
FROM v
