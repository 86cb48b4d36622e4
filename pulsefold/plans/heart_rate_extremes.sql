-- uses: downsample_grouped
SELECT recording_id,
       max(heart_rate) AS max_heart_rate, arg_min(minute, (-heart_rate, minute)) AS max_minute,
       min(heart_rate) AS min_heart_rate, arg_min(minute, (heart_rate, minute)) AS min_minute
FROM downsample_grouped WHERE heart_rate IS NOT NULL GROUP BY 1
