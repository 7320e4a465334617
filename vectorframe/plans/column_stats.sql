-- Count, mean, sample variance, min, max, non-zeros, L1 and L2 norms per position and split.
WITH cells AS (
    SELECT split, unnest(features) AS x, generate_subscripts(features, 1) AS pos
    FROM load_days
    WHERE features IS NOT NULL AND len(features) = 11 AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
)
SELECT split, (pos - 1)::INTEGER AS pos,
    count(x)::BIGINT AS n,
    avg(x) AS mean,
    coalesce(var_samp(x), 0.0) AS variance,
    min(x) AS min,
    max(x) AS max,
    count(*) FILTER (WHERE x <> 0)::BIGINT AS nonzeros,
    sum(abs(x)) AS norm_l1,
    sqrt(sum(x * x)) AS norm_l2
FROM cells
GROUP BY split, pos
