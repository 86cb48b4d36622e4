-- uses: merge_watch_timelines
WITH rest AS (
  SELECT pwid, minute, count(*) OVER ahead AS n, CAST(sum(heart_rate) OVER ahead AS DOUBLE) / 30 AS mean
  FROM merge_watch_timelines
  WHERE heart_rate IS NOT NULL AND step_count = 0
  WINDOW ahead AS (PARTITION BY pwid ORDER BY minute
                   RANGE BETWEEN CURRENT ROW AND INTERVAL 29 MINUTE FOLLOWING)
)
SELECT pwid, CAST(minute AS DATE) AS day, min(mean) AS resting_heart_rate,
       first(minute ORDER BY mean, minute) AS window_start, count(*) AS n_windows
FROM rest WHERE n = 30
GROUP BY 1, 2
