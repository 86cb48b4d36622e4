WITH g AS (
  SELECT recording_id, 'grouped' AS layout,
         CASE WHEN t IS NOT NULL AND CAST(t AS VARCHAR) NOT LIKE '%nan'
              THEN epoch_us(synced_at) / 1e6 - t END AS lag
  FROM grouped_samples
), f AS (
  SELECT recording_id, 'flat' AS layout,
         CASE WHEN timestamps IS NOT NULL AND CAST(timestamps AS VARCHAR) NOT LIKE '%nan'
              THEN epoch_us(synced_at) / 1e6 - timestamps END AS lag
  FROM flat_samples
)
SELECT recording_id, layout, count(lag) AS n_samples,
       count(*) FILTER (WHERE lag > 86400) AS n_late, max(lag) AS max_lag_seconds
FROM (SELECT * FROM g UNION ALL SELECT * FROM f) GROUP BY 1, 2
