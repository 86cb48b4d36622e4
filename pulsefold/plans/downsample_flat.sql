-- NaN is tested through its text form: DuckDB may fold isnan() to false
-- from parquet column statistics that ignore NaN.
WITH inputs AS (
  SELECT * FROM recordings WHERE layout = 'flat' AND path LIKE '%.hdf5'
), st AS (
  SELECT recording_id, count(timestamps) AS a, count("HR") AS b, count("Steps") AS c,
         count("X") AS d, count("Y") AS e, count("Z") AS f
  FROM flat_samples GROUP BY recording_id
), valid AS (
  SELECT i.recording_id FROM inputs i LEFT JOIN st USING (recording_id)
  WHERE i.decode_error IS NULL
    AND coalesce(list_contains(i.datasets, 'timestamps'), false)
    AND coalesce(list_contains(i.datasets, 'HR'), false)
    AND coalesce(list_contains(i.datasets, 'Steps'), false)
    AND coalesce(list_contains(i.datasets, 'X'), false)
    AND coalesce(list_contains(i.datasets, 'Y'), false)
    AND coalesce(list_contains(i.datasets, 'Z'), false)
    AND greatest(coalesce(a, 0), coalesce(b, 0), coalesce(c, 0), coalesce(d, 0), coalesce(e, 0), coalesce(f, 0))
        = least(coalesce(a, 0), coalesce(b, 0), coalesce(c, 0), coalesce(d, 0), coalesce(e, 0), coalesce(f, 0))
), s AS (
  SELECT recording_id,
         CAST(floor(tt / 60) AS BIGINT) - CASE WHEN floor(tt / 60) * 60 > tt THEN 1 ELSE 0 END AS m,
         CASE WHEN (CAST("HR" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "HR" END AS hr,
         CASE WHEN (CAST("Steps" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Steps" END AS steps,
         CASE WHEN (CAST("X" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "X" END AS x,
         CASE WHEN (CAST("Y" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Y" END AS y,
         CASE WHEN (CAST("Z" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Z" END AS z
  FROM (SELECT *, CASE WHEN (CAST(timestamps AS VARCHAR) LIKE '%nan') THEN NULL ELSE timestamps END AS tt
        FROM flat_samples)
  WHERE recording_id IN (SELECT recording_id FROM valid)
), agg AS (
  SELECT recording_id, m, avg(hr) AS hr, avg(x) AS x, avg(y) AS y, avg(z) AS z,
         coalesce(sum(steps), 0) AS steps
  FROM s WHERE m IS NOT NULL GROUP BY recording_id, m
)
SELECT recording_id, make_timestamp(m * 60000000) AS minute,
       CAST(round_even(hr, 0) AS BIGINT) AS heart_rate,
       CAST(printf('%.2f', x) AS DOUBLE) + 0.0 AS x,
       CAST(printf('%.2f', y) AS DOUBLE) + 0.0 AS y,
       CAST(printf('%.2f', z) AS DOUBLE) + 0.0 AS z,
       CAST(trunc(steps) AS BIGINT) AS step_count
FROM agg
