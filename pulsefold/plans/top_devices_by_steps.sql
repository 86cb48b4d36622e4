-- uses: downsample_grouped, resolve_pin
WITH t AS (
  SELECT CAST(d.minute AS DATE) AS day, p.pwid, sum(d.step_count) AS total_steps
  FROM downsample_grouped d JOIN resolve_pin p USING (recording_id)
  WHERE p.pwid <> 'InvalidPIN'
  GROUP BY 1, 2 HAVING sum(d.step_count) IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY total_steps DESC, pwid ASC) AS day_rank FROM t
)
SELECT day, CAST(day_rank AS INTEGER) AS day_rank, pwid, total_steps FROM r WHERE day_rank <= 10
