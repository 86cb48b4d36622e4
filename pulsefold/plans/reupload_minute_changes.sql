-- uses: validate_grouped, downsample_grouped
WITH v AS (
  SELECT r.path, r.recording_id,
         lag(r.recording_id) OVER (PARTITION BY r.path ORDER BY r.uploaded_at, r.recording_id) AS previous_id
  FROM recordings r JOIN validate_grouped vg ON vg.recording_id = r.recording_id AND vg.valid
), p AS (SELECT * FROM v WHERE previous_id IS NOT NULL),
n AS (SELECT p.recording_id, d.minute, d.heart_rate, d.step_count
      FROM p JOIN downsample_grouped d ON d.recording_id = p.recording_id),
o AS (SELECT p.recording_id, d.minute, d.heart_rate, d.step_count
      FROM p JOIN downsample_grouped d ON d.recording_id = p.previous_id),
j AS (SELECT coalesce(n.recording_id, o.recording_id) AS recording_id,
             n.minute IS NOT NULL AS in_new, o.minute IS NOT NULL AS in_old,
             n.heart_rate IS NOT DISTINCT FROM o.heart_rate
               AND n.step_count IS NOT DISTINCT FROM o.step_count AS same
      FROM n FULL OUTER JOIN o ON n.recording_id = o.recording_id AND n.minute = o.minute)
SELECT p.path, p.recording_id, p.previous_id,
       count(*) FILTER (WHERE j.in_new AND NOT j.in_old) AS added,
       count(*) FILTER (WHERE j.in_old AND NOT j.in_new) AS removed,
       count(*) FILTER (WHERE j.in_new AND j.in_old AND NOT j.same) AS changed,
       count(*) FILTER (WHERE j.in_new AND j.in_old AND j.same) AS same
FROM p LEFT JOIN j USING (recording_id)
GROUP BY 1, 2, 3
