-- uses: downsample_grouped
WITH acc AS (
  SELECT DISTINCT recording_id,
         make_timestamp(CAST(floor(t / 60) AS BIGINT) * 60000000
                        - CASE WHEN floor(t / 60) * 60 > t THEN 60000000 ELSE 0 END) AS minute
  FROM grouped_samples
  WHERE sensor = 'Accelerometer' AND t IS NOT NULL AND CAST(t AS VARCHAR) NOT LIKE '%nan'
)
SELECT d.recording_id, d.minute, a.recording_id IS NOT NULL AS has_acc
FROM downsample_grouped d LEFT JOIN acc a USING (recording_id, minute)
