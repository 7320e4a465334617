-- Readings per split by arrival delay in days, with the largest delay.
WITH d AS (SELECT split, date_diff('day', day, loaded_at::DATE) AS days FROM load_days)
SELECT split,
    CASE WHEN days >= 200 THEN '200 days or more'
         WHEN days >= 100 THEN '100-199 days'
         WHEN days >= 30 THEN '30-99 days'
         WHEN days >= 2 THEN '2-29 days'
         WHEN days >= 0 THEN 'same or next day'
         ELSE 'before its day' END AS lateness,
    count(*)::BIGINT AS n, max(days)::INTEGER AS max_days
FROM d
GROUP BY ALL
