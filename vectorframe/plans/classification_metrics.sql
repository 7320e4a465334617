-- tp, fp, fn, precision, recall and F1 of each class on test images.
WITH img AS (
    SELECT image_id, split, label, pixels FROM digit_images WHERE pixels IS NOT NULL AND len(pixels) = 784 AND len(list_filter(pixels, lambda p: p IS NULL OR p < 0 OR p > 255)) = 0
),
net AS (
    SELECT DISTINCT ON (layer, unit) layer, unit, bias, weights FROM mlp_layers
),
h0 AS (
    SELECT image_id, generate_subscripts(pixels, 1) - 1 AS i, unnest(pixels)::DOUBLE / 255.0::DOUBLE AS v FROM img
),
w1 AS (SELECT unit, bias, generate_subscripts(weights, 1) - 1 AS i, unnest(weights) AS w FROM net WHERE layer = 1),
z1 AS (
    SELECT h0.image_id, w1.unit AS i, any_value(w1.bias) + sum(w1.w * h0.v) AS z
    FROM h0 JOIN w1 USING (i) GROUP BY h0.image_id, w1.unit
),
h1 AS (SELECT image_id, i, CASE WHEN z > 0 THEN z ELSE 0.01 * z END AS v FROM z1),
w2 AS (SELECT unit, bias, generate_subscripts(weights, 1) - 1 AS i, unnest(weights) AS w FROM net WHERE layer = 2),
z2 AS (
    SELECT h1.image_id, w2.unit AS i, any_value(w2.bias) + sum(w2.w * h1.v) AS z
    FROM h1 JOIN w2 USING (i) GROUP BY h1.image_id, w2.unit
),
h2 AS (SELECT image_id, i, CASE WHEN z > 0 THEN z ELSE 0.01 * z END AS v FROM z2),
w3 AS (SELECT unit, bias, generate_subscripts(weights, 1) - 1 AS i, unnest(weights) AS w FROM net WHERE layer = 3),
z3 AS (
    SELECT h2.image_id, w3.unit AS k, any_value(w3.bias) + sum(w3.w * h2.v) AS z
    FROM h2 JOIN w3 USING (i) GROUP BY h2.image_id, w3.unit
),
soft AS (
    SELECT image_id, k, exp(z - max(z) OVER (PARTITION BY image_id)) AS e FROM z3
),
probs AS (
    SELECT image_id, list(e / total ORDER BY k) AS probs
    FROM (SELECT image_id, k, e, sum(e) OVER (PARTITION BY image_id) AS total FROM soft)
    GROUP BY image_id
),
scored AS (
    SELECT img.image_id, img.split, img.label, probs.probs,
        (list_position(probs.probs, list_max(probs.probs)) - 1)::INTEGER AS prediction
    FROM img JOIN probs USING (image_id)
)
, rows_ AS (SELECT label, prediction FROM scored WHERE split = 'test' AND label IS NOT NULL),
classes AS (SELECT range::INTEGER AS cls FROM range(10)),
counts AS (
    SELECT cls,
        (SELECT count(*) FROM rows_ WHERE label = cls AND prediction = cls)::BIGINT AS tp,
        (SELECT count(*) FROM rows_ WHERE label <> cls AND prediction = cls)::BIGINT AS fp,
        (SELECT count(*) FROM rows_ WHERE label = cls AND prediction <> cls)::BIGINT AS fn
    FROM classes
),
pr AS (
    SELECT cls, tp, fp, fn,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
        CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
    FROM counts
)
SELECT cls, tp, fp, fn, precision, recall, CASE WHEN precision IS NULL OR recall IS NULL THEN NULL WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM pr
