WITH s AS (
  SELECT recording_id, sensor, pos, t AS time FROM grouped_samples
  UNION ALL
  SELECT recording_id, 'flat', pos, timestamps FROM flat_samples
), g AS (
  SELECT *, CAST(time AS VARCHAR) LIKE '%nan' AS is_nan,
         CASE WHEN time IS NOT NULL AND CAST(time AS VARCHAR) NOT LIKE '%nan' THEN time END AS good
  FROM s
), w AS (
  SELECT *, max(good) OVER (PARTITION BY recording_id, sensor ORDER BY pos
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM g
), reps AS (
  SELECT recording_id, sensor, sum(c - 1) AS repeated_time
  FROM (SELECT recording_id, sensor, good, count(*) AS c FROM g WHERE good IS NOT NULL GROUP BY 1, 2, 3)
  GROUP BY 1, 2
)
SELECT w.recording_id, w.sensor, count(*) AS n_rows,
       count(*) FILTER (WHERE w.time IS NULL) AS null_time,
       count(*) FILTER (WHERE w.is_nan) AS nan_time,
       count(*) FILTER (WHERE w.good < 946684800) AS before_2000,
       CAST(coalesce(max(r.repeated_time), 0) AS BIGINT) AS repeated_time,
       count(*) FILTER (WHERE w.good < w.prev_max) AS out_of_order
FROM w LEFT JOIN reps r USING (recording_id, sensor)
GROUP BY 1, 2
