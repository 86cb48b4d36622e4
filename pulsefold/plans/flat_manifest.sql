-- uses: validate_flat, resolve_device_id
WITH v AS (
  SELECT v.recording_id, v.valid, v.reason, d.device_id, r.path AS input_path,
         CASE WHEN v.valid THEN 'out/' || replace(regexp_extract(r.path, '[^/]*$'), '.hdf5', '.json') END AS out_path
  FROM validate_flat v JOIN resolve_device_id d USING (recording_id) JOIN recordings r USING (recording_id)
), m AS (
  SELECT *, CASE WHEN NOT valid THEN reason
                 WHEN count(*) FILTER (WHERE valid) OVER (PARTITION BY out_path) > 1 THEN 'duplicate_name' END AS why
  FROM v
)
SELECT recording_id, CASE WHEN why IS NULL THEN 'success' ELSE 'error' END AS result, device_id,
       input_path, out_path AS path, why AS reason
FROM m
