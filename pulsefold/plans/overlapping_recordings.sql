-- uses: downsample_grouped, resolve_pin
WITH r AS (
  SELECT d.recording_id, p.pwid, min(d.minute) AS f, max(d.minute) AS l
  FROM downsample_grouped d JOIN resolve_pin p USING (recording_id)
  WHERE p.pwid <> 'InvalidPIN' GROUP BY 1, 2
)
SELECT a.recording_id AS recording_a, b.recording_id AS recording_b, a.pwid,
       CAST((epoch(least(a.l, b.l)) - epoch(greatest(a.f, b.f))) // 60 + 1 AS BIGINT) AS overlap_minutes
FROM r a JOIN r b ON a.pwid = b.pwid AND a.recording_id < b.recording_id
WHERE greatest(a.f, b.f) <= least(a.l, b.l)
