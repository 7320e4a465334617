-- Positive (first target at least 0.5), negative and unlabelled readings per split.
WITH t AS (SELECT split, targets[1] AS y FROM load_days)
SELECT split,
    count(*) FILTER (WHERE y IS NOT NULL AND NOT isnan(y) AND y >= 0.5)::BIGINT AS positive,
    count(*) FILTER (WHERE y IS NOT NULL AND NOT isnan(y) AND y < 0.5)::BIGINT AS negative,
    count(*) FILTER (WHERE y IS NULL OR isnan(y))::BIGINT AS neither
FROM t
GROUP BY split
