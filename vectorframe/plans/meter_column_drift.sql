-- Distance between each meter's use and train means of its scaled measured columns, January to July.
WITH cells AS (
    SELECT meter_id, split, unnest(features) AS x, generate_subscripts(features, 1) AS pos
    FROM load_days
    WHERE month(day) <= 7 AND features IS NOT NULL AND len(features) = 11 AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
),
mx AS (SELECT pos, CASE WHEN max(abs(x)) = 0 THEN 1 ELSE max(abs(x)) END AS most FROM cells GROUP BY pos),
m AS (SELECT meter_id, split, pos, avg(x) / any_value(most) AS mean, count(*) AS n FROM cells JOIN mx USING (pos) WHERE pos IN (1, 2, 9, 10, 11) GROUP BY meter_id, split, pos),
t AS (SELECT meter_id, pos, mean, n FROM m WHERE split = 'train'),
u AS (SELECT meter_id, pos, mean, n FROM m WHERE split = 'use'),
d AS (
    SELECT t.meter_id, any_value(t.n)::BIGINT AS n_train, any_value(u.n)::BIGINT AS n_use,
        list((u.mean - t.mean) * (u.mean - t.mean) ORDER BY t.pos) AS sq
    FROM t JOIN u USING (meter_id, pos) GROUP BY t.meter_id
)
SELECT meter_id, n_train, n_use, sqrt(list_reduce(sq, lambda a, b: a + b, 0.0::DOUBLE)) AS distance FROM d
