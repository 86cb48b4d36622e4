-- uses: downsample_grouped
SELECT heart_rate, count(*) AS n_minutes, count(DISTINCT recording_id) AS n_recordings
FROM downsample_grouped WHERE heart_rate IS NOT NULL GROUP BY 1
