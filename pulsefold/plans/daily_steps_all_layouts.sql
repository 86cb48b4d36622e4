-- uses: downsample_grouped, downsample_flat, resolve_pin, resolve_device_id
WITH m AS (
  SELECT p.pwid AS device, CAST(d.minute AS DATE) AS day, d.step_count AS g, NULL::BIGINT AS f
  FROM downsample_grouped d JOIN resolve_pin p USING (recording_id)
  UNION ALL
  SELECT r.device_id, CAST(d.minute AS DATE), NULL::BIGINT, d.step_count
  FROM downsample_flat d JOIN resolve_device_id r USING (recording_id)
)
SELECT device, day, sum(g) AS grouped_steps, sum(f) AS flat_steps,
       coalesce(sum(g), 0) + coalesce(sum(f), 0) AS total_steps
FROM m GROUP BY 1, 2
