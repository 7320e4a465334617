-- Valid vectors divided position by position by their split's largest absolute values.
WITH v AS (
    SELECT day_id, split, features FROM load_days WHERE features IS NOT NULL AND len(features) = 11 AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
),
cells AS (
    SELECT split, unnest(features) AS x, generate_subscripts(features, 1) AS pos FROM v
),
maxima AS (
    SELECT split, list(m ORDER BY pos) AS mx
    FROM (SELECT split, pos, max(abs(x)) AS m FROM cells GROUP BY split, pos)
    GROUP BY split
)
SELECT v.day_id, v.split,
    list_transform(range(1, 12), lambda i: CASE WHEN mx[i] = 0 THEN 0.0::DOUBLE ELSE v.features[i] / mx[i] END) AS scaled
FROM v JOIN maxima USING (split)
