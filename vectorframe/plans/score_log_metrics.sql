-- Per model: accuracy, macro precision, recall, F1 and log loss from the latest scores.
WITH latest AS (
    SELECT image_id, model_tag, arg_max(struct_pack(label := label, probs := probs), (scored_at, score_id)) AS s
    FROM digit_scores GROUP BY image_id, model_tag
),
usable AS (
    SELECT model_tag, s.label AS label, s.probs AS probs,
        (list_position(s.probs, list_max(s.probs)) - 1)::INTEGER AS prediction
    FROM latest
    WHERE s.label IS NOT NULL AND s.probs IS NOT NULL AND len(s.probs) = 10
      AND len(list_filter(s.probs, lambda p: p IS NULL OR isnan(p))) = 0
),
classes AS (SELECT DISTINCT model_tag, c.range::INTEGER AS cls FROM usable, range(10) c),
counts AS (SELECT k.model_tag, k.cls, count(*) FILTER (WHERE u.label = k.cls AND u.prediction = k.cls) AS tp, count(*) FILTER (WHERE u.label <> k.cls AND u.prediction = k.cls) AS fp, count(*) FILTER (WHERE u.label = k.cls AND u.prediction <> k.cls) AS fn FROM classes k JOIN usable u USING (model_tag) GROUP BY k.model_tag, k.cls),
macro AS (SELECT model_tag, avg(CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END) AS p, avg(CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END) AS r FROM counts GROUP BY model_tag),
totals AS (SELECT model_tag, count(*) AS n, count(*) FILTER (WHERE label = prediction) AS hits, avg(-ln(greatest(probs[label + 1], 1e-15))) AS log_loss FROM usable GROUP BY model_tag)
SELECT model_tag, n::BIGINT AS n, hits / n AS accuracy, p AS macro_precision, r AS macro_recall, CASE WHEN p IS NULL OR r IS NULL THEN NULL WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS macro_f1, log_loss FROM totals JOIN macro USING (model_tag)
