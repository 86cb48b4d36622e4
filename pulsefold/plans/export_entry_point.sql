-- uses: grouped_manifest, flat_manifest
WITH files AS (SELECT DISTINCT file_id, path FROM landing_files),
routed AS (
  SELECT f.file_id, f.path,
         CASE WHEN r.layout = 'grouped' AND (lower(f.path) LIKE '%.h5' OR lower(f.path) LIKE '%.hdf5') THEN 'grouped'
              WHEN r.layout = 'flat' AND f.path LIKE '%.hdf5' THEN 'flat'
              ELSE 'skipped' END AS route
  FROM files f LEFT JOIN recordings r ON r.recording_id = f.file_id
), m AS (
  SELECT recording_id, result, reason FROM grouped_manifest
  UNION ALL SELECT recording_id, result, reason FROM flat_manifest
)
SELECT r.file_id, r.path, r.route,
       CASE WHEN r.route <> 'skipped' THEN m.result END AS result,
       CASE WHEN r.route <> 'skipped' THEN m.reason END AS reason
FROM routed r LEFT JOIN m ON m.recording_id = r.file_id
