-- uses: downsample_flat
SELECT recording_id, min(minute) AS first_minute, max(minute) AS last_minute,
       CAST(epoch(max(minute)) - epoch(min(minute)) AS BIGINT) // 60 + 1 AS span_minutes,
       count(*) AS observed_minutes, count(heart_rate) AS hr_minutes,
       sum(step_count) AS total_steps,
       count(*) / (CAST(epoch(max(minute)) - epoch(min(minute)) AS BIGINT) // 60 + 1) AS coverage
FROM downsample_flat GROUP BY 1
