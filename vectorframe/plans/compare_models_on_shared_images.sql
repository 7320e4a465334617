-- Images both models have scored, by which model was right, per label and in all.
WITH latest AS (
    SELECT image_id, model_tag, label, probs
    FROM (SELECT *, row_number() OVER (PARTITION BY image_id, model_tag ORDER BY scored_at DESC, score_id DESC) AS rn FROM digit_scores)
    WHERE rn = 1
),
usable AS (
    SELECT image_id, model_tag, label, list_position(probs, list_max(probs)) - 1 = label AS ok
    FROM latest
    WHERE label IS NOT NULL AND len(probs) = 10 AND len(list_filter(probs, lambda x: x IS NULL OR isnan(x))) = 0
),
shared AS (
    SELECT b.label, b.ok AS b, c.ok AS c
    FROM usable b JOIN usable c ON b.image_id = c.image_id AND b.label = c.label
    WHERE b.model_tag = 'baseline' AND c.model_tag = 'candidate'
)
SELECT label, count(*)::BIGINT AS n, count_if(b AND c)::BIGINT AS both_right,
    count_if(b AND NOT c)::BIGINT AS only_baseline_right, count_if(c AND NOT b)::BIGINT AS only_candidate_right,
    count_if(NOT b AND NOT c)::BIGINT AS both_wrong
FROM shared
GROUP BY GROUPING SETS ((label), ())
