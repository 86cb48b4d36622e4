-- uses: minute_spine
WITH a AS (
  SELECT recording_id, minute,
         lag(minute) OVER (PARTITION BY recording_id ORDER BY minute) AS prev
  FROM minute_spine WHERE has_acc
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch(minute) - epoch(prev) > 300 THEN 1 ELSE 0 END)
            OVER (PARTITION BY recording_id ORDER BY minute) AS session
  FROM a
)
SELECT recording_id, min(minute) AS session_start, max(minute) AS session_end,
       CAST((epoch(max(minute)) - epoch(min(minute))) // 60 + 1 AS BIGINT) AS minutes,
       count(*) AS acc_minutes
FROM s GROUP BY recording_id, session
