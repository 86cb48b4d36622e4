-- uses: downsample_grouped, downsample_flat, resolve_pin, resolve_device_id
WITH m AS (
  SELECT p.pwid AS device, CAST(d.minute AS DATE) AS day, 'grouped' AS layout, d.heart_rate
  FROM downsample_grouped d JOIN resolve_pin p USING (recording_id)
  UNION ALL
  SELECT r.device_id, CAST(d.minute AS DATE), 'flat', d.heart_rate
  FROM downsample_flat d JOIN resolve_device_id r USING (recording_id)
)
SELECT device, day,
       count(heart_rate) FILTER (WHERE layout = 'grouped') AS grouped_hr_minutes,
       count(heart_rate) FILTER (WHERE layout = 'flat') AS flat_hr_minutes,
       avg(heart_rate) AS mean_heart_rate, max(heart_rate) AS max_heart_rate
FROM m GROUP BY 1, 2
