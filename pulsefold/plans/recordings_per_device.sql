-- uses: grouped_manifest, flat_manifest
SELECT m.layout, m.device, count(*) AS n_recordings,
       count(*) FILTER (WHERE m.result = 'success') AS n_success,
       min(r.uploaded_at) AS first_uploaded_at, max(r.uploaded_at) AS last_uploaded_at
FROM (SELECT recording_id, 'grouped' AS layout, pwid AS device, result FROM grouped_manifest
      UNION ALL
      SELECT recording_id, 'flat', device_id, result FROM flat_manifest) m
JOIN recordings r USING (recording_id)
GROUP BY 1, 2
