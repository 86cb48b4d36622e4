WITH c AS (
  SELECT 'grouped_samples' AS sample_table, 'grouped' AS want, recording_id, count(*) AS n_rows
  FROM grouped_samples GROUP BY recording_id
  UNION ALL
  SELECT 'flat_samples', 'flat', recording_id, count(*) FROM flat_samples GROUP BY recording_id
)
SELECT c.sample_table, c.recording_id,
       CASE WHEN r.recording_id IS NULL THEN 'missing' ELSE 'wrong_layout' END AS problem,
       c.n_rows
FROM c LEFT JOIN recordings r USING (recording_id)
WHERE r.recording_id IS NULL OR r.layout <> c.want
