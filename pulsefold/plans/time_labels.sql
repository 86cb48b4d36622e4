-- uses: grouped_manifest
WITH firsts AS (
  SELECT recording_id,
         make_timestamp(min(CAST(floor(t / 60) AS BIGINT) * 60000000
                            - CASE WHEN floor(t / 60) * 60 > t THEN 60000000 ELSE 0 END)) AS first_minute
  FROM grouped_samples
  WHERE sensor = 'Accelerometer' AND t IS NOT NULL AND CAST(t AS VARCHAR) NOT LIKE '%nan'
  GROUP BY 1
)
SELECT f.recording_id, f.first_minute,
       strftime(f.first_minute, '%Y-%m-%dT%H:%M:00Z') AS first_text,
       strftime(date_trunc('hour', f.first_minute), '%Y-%m-%dT%H:00:00Z') AS hour_label,
       strftime(date_trunc('hour', f.first_minute), '%Y%m%d-%H0000') AS hour_stamp
FROM firsts f JOIN grouped_manifest m USING (recording_id)
WHERE m.reason IS NULL OR m.reason IN ('bad_pin', 'duplicate_name')
