-- uses: downsample_grouped, downsample_flat, resolve_pin, resolve_device_id
SELECT d.recording_id, 'grouped' AS layout, p.pwid AS device,
       strftime(d.minute, '%Y-%m-%dT%H:%M:00Z') AS "timestamp", d.heart_rate, d.step_count,
       NULL::DOUBLE AS x, NULL::DOUBLE AS y, NULL::DOUBLE AS z
FROM downsample_grouped d JOIN resolve_pin p USING (recording_id)
UNION ALL
SELECT d.recording_id, 'flat', r.device_id, strftime(d.minute, '%Y-%m-%dT%H:%M:00Z'),
       d.heart_rate, d.step_count, d.x, d.y, d.z
FROM downsample_flat d JOIN resolve_device_id r USING (recording_id)
