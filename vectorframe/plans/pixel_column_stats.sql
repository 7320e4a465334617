-- Per pixel position statistics of valid train images, pixels scaled to [0, 1].
WITH cells AS (
    SELECT unnest(pixels)::DOUBLE / 255.0::DOUBLE AS x, generate_subscripts(pixels, 1) AS pos
    FROM digit_images
    WHERE split = 'train' AND pixels IS NOT NULL AND len(pixels) = 784 AND len(list_filter(pixels, lambda p: p IS NULL OR p < 0 OR p > 255)) = 0
)
SELECT (pos - 1)::INTEGER AS pos, count(x)::BIGINT AS n, avg(x) AS mean, coalesce(var_samp(x), 0.0) AS variance,
    min(x) AS min, max(x) AS max, count(*) FILTER (WHERE x <> 0)::BIGINT AS nonzeros
FROM cells
GROUP BY pos
