-- uses: downsample_grouped
SELECT recording_id, minute, heart_rate FROM downsample_grouped
