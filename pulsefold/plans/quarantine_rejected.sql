-- uses: grouped_manifest, flat_manifest
SELECT m.recording_id, m.layout, m.reason, r.path, r.size_bytes, r.uploaded_at, r.decode_error
FROM (SELECT recording_id, 'grouped' AS layout, reason FROM grouped_manifest WHERE result = 'error'
      UNION ALL
      SELECT recording_id, 'flat', reason FROM flat_manifest WHERE result = 'error') m
JOIN recordings r USING (recording_id)
