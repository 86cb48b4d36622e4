-- uses: grouped_manifest, flat_manifest
SELECT recording_id, 'grouped' AS layout, path FROM grouped_manifest
WHERE reason IS NULL OR reason IN ('bad_pin', 'duplicate_name')
UNION ALL
SELECT recording_id, 'flat', path FROM flat_manifest
WHERE reason IS NULL OR reason = 'duplicate_name'
