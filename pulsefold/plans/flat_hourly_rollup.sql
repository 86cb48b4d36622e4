-- uses: downsample_flat
SELECT recording_id, date_trunc('hour', minute) AS hour, count(*) AS minutes,
       count(heart_rate) AS hr_minutes, avg(heart_rate) AS mean_heart_rate,
       avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z, sum(step_count) AS total_steps
FROM downsample_flat GROUP BY 1, 2
