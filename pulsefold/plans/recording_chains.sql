-- uses: downsample_grouped, resolve_pin
WITH r AS (
  SELECT d.recording_id, p.pwid, min(d.minute) AS f, max(d.minute) AS l
  FROM downsample_grouped d JOIN resolve_pin p USING (recording_id)
  WHERE p.pwid <> 'InvalidPIN' GROUP BY 1, 2
), o AS (
  SELECT *, max(l) OVER (PARTITION BY pwid ORDER BY f, recording_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM r
), c AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR f > prev_end + INTERVAL 10 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY pwid ORDER BY f, recording_id) AS chain
  FROM o
)
SELECT recording_id, pwid,
       min(recording_id) OVER w AS chain_id, min(f) OVER w AS chain_start,
       max(l) OVER w AS chain_end, count(*) OVER w AS chain_size
FROM c WINDOW w AS (PARTITION BY pwid, chain)
