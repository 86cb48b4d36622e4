-- uses: downsample_grouped
WITH hr AS (
  SELECT d.* FROM downsample_grouped d JOIN recordings r USING (recording_id)
  WHERE list_contains(r.groups, 'Heart_rate') AND d.heart_rate IS NULL
), runs AS (
  SELECT recording_id, minute,
         epoch(minute) // 60 - row_number() OVER (PARTITION BY recording_id ORDER BY minute) AS run
  FROM hr
)
SELECT recording_id, min(minute) AS gap_start, max(minute) AS gap_end, count(*) AS minutes
FROM runs GROUP BY recording_id, run
