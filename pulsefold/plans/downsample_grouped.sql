-- NaN is tested through its text form: DuckDB may fold isnan() to false
-- from parquet column statistics that ignore NaN.
WITH inputs AS (
  SELECT * FROM recordings
  WHERE layout = 'grouped' AND (lower(path) LIKE '%.h5' OR lower(path) LIKE '%.hdf5')
), s AS (
  SELECT recording_id, sensor, t, value,
         CAST(floor(tt / 60) AS BIGINT) - CASE WHEN floor(tt / 60) * 60 > tt THEN 1 ELSE 0 END AS m
  FROM (SELECT *, CASE WHEN (CAST(t AS VARCHAR) LIKE '%nan') THEN NULL ELSE t END AS tt FROM grouped_samples)
), st AS (
  SELECT recording_id,
         count(*) FILTER (WHERE sensor = 'Heart_rate' AND t IS NOT NULL) AS hr_t_len,
         count(*) FILTER (WHERE sensor = 'Heart_rate' AND value IS NOT NULL) AS hr_v_len,
         min(m) FILTER (WHERE sensor = 'Accelerometer') AS first_m,
         max(m) FILTER (WHERE sensor = 'Accelerometer') AS last_m
  FROM s GROUP BY recording_id
), valid AS (
  SELECT i.recording_id, st.first_m, st.last_m,
         coalesce(list_contains(i.groups, 'Heart_rate'), false) AS has_hr,
         coalesce(list_contains(i.groups, 'Step_count'), false) AS has_steps
  FROM inputs i JOIN st USING (recording_id)
  WHERE i.decode_error IS NULL
    AND coalesce(list_contains(i.datasets, 'Accelerometer/Ch_0/Data/t'), false)
    AND NOT (coalesce(list_contains(i.groups, 'Heart_rate'), false)
             AND (NOT coalesce(list_contains(i.datasets, 'Heart_rate/Ch_0/Data/t'), false)
                  OR NOT coalesce(list_contains(i.datasets, 'Heart_rate/Ch_0/Data/heart_rate'), false)))
    AND NOT (coalesce(list_contains(i.groups, 'Heart_rate'), false)
             AND coalesce(st.hr_t_len, 0) <> coalesce(st.hr_v_len, 0))
    AND NOT (coalesce(list_contains(i.groups, 'Step_count'), false)
             AND NOT coalesce(list_contains(i.datasets, 'Step_count/Ch_0/Data/t'), false))
    AND st.first_m IS NOT NULL
    AND (st.last_m - st.first_m) * 60 <= 366 * 86400
), spine AS (
  SELECT recording_id, has_hr, has_steps, unnest(generate_series(first_m, last_m)) AS m
  FROM valid
), hr AS (
  SELECT recording_id, m, avg(value) AS hr_mean
  FROM s WHERE sensor = 'Heart_rate' AND m IS NOT NULL AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) LIKE '%nan')
  GROUP BY recording_id, m
), steps AS (
  SELECT recording_id, m, count(*) AS n
  FROM s WHERE sensor = 'Step_count' AND m IS NOT NULL
  GROUP BY recording_id, m
)
SELECT sp.recording_id,
       make_timestamp(sp.m * 60000000) AS minute,
       CASE WHEN sp.has_hr THEN CAST(round_even(hr.hr_mean, 0) AS BIGINT) END AS heart_rate,
       CASE WHEN sp.has_steps THEN coalesce(steps.n, 0) END AS step_count
FROM spine sp
LEFT JOIN hr ON hr.recording_id = sp.recording_id AND hr.m = sp.m
LEFT JOIN steps ON steps.recording_id = sp.recording_id AND steps.m = sp.m
