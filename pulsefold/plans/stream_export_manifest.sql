-- uses: validate_grouped, validate_flat, resolve_pin, resolve_device_id
WITH firsts AS (
  SELECT recording_id,
         make_timestamp(min(CAST(floor(t / 60) AS BIGINT) * 60000000
                            - CASE WHEN floor(t / 60) * 60 > t THEN 60000000 ELSE 0 END)) AS first_minute
  FROM grouped_samples
  WHERE sensor = 'Accelerometer' AND t IS NOT NULL AND CAST(t AS VARCHAR) NOT LIKE '%nan'
  GROUP BY 1
), g AS (
  SELECT v.recording_id, 'grouped' AS layout, p.pwid AS device,
         CASE WHEN NOT v.valid THEN v.reason WHEN contains(p.pwid, '/') THEN 'bad_pin' END AS why,
         CASE WHEN v.valid THEN 'out/' || p.pwid || '_' || strftime(date_trunc('hour', f.first_minute), '%Y%m%d-%H0000')
              || '_' || regexp_replace(regexp_extract(r.path, '[^/]*$'), '^(\.*[^.].*)\.[^.]*$', '\1', 's') || '.json' END AS path
  FROM validate_grouped v JOIN resolve_pin p USING (recording_id)
  JOIN recordings r USING (recording_id) LEFT JOIN firsts f USING (recording_id)
), f AS (
  SELECT v.recording_id, 'flat' AS layout, d.device_id AS device,
         CASE WHEN NOT v.valid THEN v.reason END AS why,
         CASE WHEN v.valid THEN 'out/' || replace(regexp_extract(r.path, '[^/]*$'), '.hdf5', '.json') END AS path
  FROM validate_flat v JOIN resolve_device_id d USING (recording_id) JOIN recordings r USING (recording_id)
)
SELECT recording_id, layout, CASE WHEN why IS NULL THEN 'success' ELSE 'error' END AS result,
       device, path, why AS reason
FROM (SELECT * FROM g UNION ALL SELECT * FROM f)
