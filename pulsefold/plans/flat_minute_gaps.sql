-- uses: downsample_flat
WITH o AS (
  SELECT recording_id, minute, lag(minute) OVER (PARTITION BY recording_id ORDER BY minute) AS prev
  FROM downsample_flat
)
SELECT recording_id, prev + INTERVAL 1 MINUTE AS gap_start, minute - INTERVAL 1 MINUTE AS gap_end,
       CAST((epoch(minute) - epoch(prev)) // 60 - 1 AS BIGINT) AS minutes
FROM o WHERE prev IS NOT NULL AND epoch(minute) - epoch(prev) > 60
