-- uses: validate_grouped
WITH s AS (
  SELECT recording_id, pos, t,
         CASE WHEN CAST(value AS VARCHAR) LIKE '%nan' THEN NULL ELSE value END AS v,
         t IS NOT NULL AND CAST(t AS VARCHAR) NOT LIKE '%nan' AS timed
  FROM grouped_samples WHERE sensor = 'Step_count'
), w AS (
  SELECT *, last_value(v IGNORE NULLS) OVER (PARTITION BY recording_id ORDER BY pos
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_v
  FROM s
), reps AS (
  SELECT recording_id, sum(c - 1) AS repeated_times
  FROM (SELECT recording_id, t, count(*) AS c FROM s WHERE timed GROUP BY 1, 2) GROUP BY 1
)
SELECT w.recording_id, count(*) FILTER (WHERE w.timed) AS step_rows,
       min(w.v) AS counter_min, max(w.v) AS counter_max,
       count(*) FILTER (WHERE w.v < w.prev_v) AS decreases,
       CAST(coalesce(max(r.repeated_times), 0) AS BIGINT) AS repeated_times
FROM w JOIN validate_grouped vg ON vg.recording_id = w.recording_id AND vg.valid
LEFT JOIN reps r ON r.recording_id = w.recording_id
GROUP BY 1 HAVING min(w.v) IS NOT NULL
