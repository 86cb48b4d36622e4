-- uses: validate_flat, downsample_flat
WITH cur AS (
  SELECT r.path, arg_max(r.recording_id, (r.uploaded_at, r.recording_id)) AS rid
  FROM recordings r JOIN validate_flat v ON v.recording_id = r.recording_id AND v.valid
  GROUP BY r.path
)
SELECT c.path, d.minute, d.recording_id, d.heart_rate, d.x, d.y, d.z, d.step_count
FROM cur c JOIN downsample_flat d ON d.recording_id = c.rid
