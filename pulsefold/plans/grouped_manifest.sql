-- uses: validate_grouped, resolve_pin
WITH firsts AS (
  SELECT recording_id,
         make_timestamp(min(CAST(floor(t / 60) AS BIGINT) * 60000000
                            - CASE WHEN floor(t / 60) * 60 > t THEN 60000000 ELSE 0 END)) AS first_minute
  FROM grouped_samples
  WHERE sensor = 'Accelerometer' AND t IS NOT NULL AND CAST(t AS VARCHAR) NOT LIKE '%nan'
  GROUP BY 1
), v AS (
  SELECT v.recording_id, v.valid, v.reason, p.pwid, r.path,
         CASE WHEN v.valid THEN strftime(date_trunc('hour', f.first_minute), '%Y-%m-%dT%H:00:00Z') END AS ts,
         CASE WHEN v.valid THEN 'out/' || p.pwid || '_' || strftime(date_trunc('hour', f.first_minute), '%Y%m%d-%H0000')
              || '_' || regexp_replace(regexp_extract(r.path, '[^/]*$'), '^(\.*[^.].*)\.[^.]*$', '\1', 's') || '.json' END AS out_path
  FROM validate_grouped v JOIN resolve_pin p USING (recording_id)
  JOIN recordings r USING (recording_id) LEFT JOIN firsts f USING (recording_id)
), d AS (
  SELECT *, count(*) FILTER (WHERE valid) OVER (PARTITION BY out_path) AS same_name FROM v
), m AS (
  SELECT *, CASE WHEN NOT valid THEN reason WHEN contains(pwid, '/') THEN 'bad_pin'
                 WHEN same_name > 1 THEN 'duplicate_name' END AS why
  FROM d
)
SELECT recording_id, CASE WHEN why IS NULL THEN 'success' ELSE 'error' END AS result, pwid,
       ts AS "timestamp", out_path AS path, why AS reason
FROM m
