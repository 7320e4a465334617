-- Element-wise mean of the distinct workers' copies of each unit, per round.
WITH uniq AS (SELECT DISTINCT worker_id, round, layer, unit, bias, weights FROM worker_params),
cells AS (
    SELECT round, layer, unit, generate_subscripts(weights, 1) AS pos, unnest(weights) AS w FROM uniq
),
w AS (
    SELECT round, layer, unit, list(m ORDER BY pos) AS weights
    FROM (SELECT round, layer, unit, pos, avg(w) AS m FROM cells GROUP BY ALL) GROUP BY ALL
),
b AS (
    SELECT round, layer, unit, count(DISTINCT worker_id)::BIGINT AS n_workers, avg(bias) AS bias FROM uniq GROUP BY ALL
)
SELECT round, layer, unit, n_workers, bias, weights FROM b JOIN w USING (round, layer, unit)
