-- uses: downsample_grouped, resolve_pin
SELECT p.pwid, CAST(d.minute AS DATE) AS day, count(DISTINCT d.recording_id) AS recordings,
       count(*) AS minutes, count(d.heart_rate) AS hr_minutes,
       avg(d.heart_rate) AS mean_heart_rate, sum(d.step_count) AS total_steps
FROM downsample_grouped d JOIN resolve_pin p USING (recording_id)
GROUP BY 1, 2
