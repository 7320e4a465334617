-- Distance of each worker's copy of the network from its round's average.
WITH uniq AS (SELECT DISTINCT worker_id, round, layer, unit, bias, weights FROM worker_params),
cells AS (
    SELECT worker_id, round, layer, unit, generate_subscripts(weights, 1) AS pos, unnest(weights) AS w FROM uniq
),
avg_w AS (SELECT round, layer, unit, pos, avg(w) AS m FROM cells GROUP BY ALL),
avg_b AS (SELECT round, layer, unit, avg(bias) AS mb FROM uniq GROUP BY ALL),
sq AS (
    SELECT c.worker_id, c.round, sum((c.w - a.m) * (c.w - a.m)) AS s
    FROM cells c JOIN avg_w a USING (round, layer, unit, pos) GROUP BY ALL
),
sqb AS (
    SELECT u.worker_id, u.round, count(*)::BIGINT AS n_units, sum((u.bias - b.mb) * (u.bias - b.mb)) AS s
    FROM uniq u JOIN avg_b b USING (round, layer, unit) GROUP BY ALL
)
SELECT sqb.round, sqb.worker_id, sqb.n_units, sqrt(sqb.s + sq.s) AS distance
FROM sqb JOIN sq USING (worker_id, round)
