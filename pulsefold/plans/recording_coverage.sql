-- uses: downsample_grouped
SELECT recording_id, min(minute) AS first_minute, max(minute) AS last_minute,
       count(*) AS spine_minutes, count(heart_rate) AS hr_minutes,
       count(*) FILTER (WHERE step_count > 0) AS step_minutes,
       sum(step_count) AS total_steps,
       count(heart_rate) / count(*) AS hr_coverage
FROM downsample_grouped GROUP BY 1
