-- uses: downsample_grouped
SELECT recording_id, minute, step_count FROM downsample_grouped
