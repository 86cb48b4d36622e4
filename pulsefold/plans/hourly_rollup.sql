-- uses: downsample_grouped
SELECT recording_id, date_trunc('hour', minute) AS hour, count(*) AS minutes,
       count(heart_rate) AS hr_minutes, avg(heart_rate) AS mean_heart_rate,
       sum(step_count) AS total_steps
FROM downsample_grouped GROUP BY 1, 2
