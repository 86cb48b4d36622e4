-- uses: downsample_grouped, resolve_pin
SELECT p.pwid, d.minute,
       first(d.heart_rate ORDER BY r.uploaded_at DESC, r.recording_id DESC)
         FILTER (WHERE d.heart_rate IS NOT NULL) AS heart_rate,
       first(d.step_count ORDER BY r.uploaded_at DESC, r.recording_id DESC)
         FILTER (WHERE d.step_count IS NOT NULL) AS step_count,
       count(*) AS n_recordings
FROM downsample_grouped d JOIN resolve_pin p USING (recording_id) JOIN recordings r USING (recording_id)
WHERE p.pwid <> 'InvalidPIN'
GROUP BY 1, 2
