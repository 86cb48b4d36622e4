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
), j AS (
  SELECT i.recording_id,
    CASE
      WHEN i.decode_error IS NOT NULL THEN 'decode_error'
      WHEN NOT coalesce(list_contains(i.datasets, 'Accelerometer/Ch_0/Data/t'), false) THEN 'missing_acc'
      WHEN coalesce(list_contains(i.groups, 'Heart_rate'), false)
           AND (NOT coalesce(list_contains(i.datasets, 'Heart_rate/Ch_0/Data/t'), false)
                OR NOT coalesce(list_contains(i.datasets, 'Heart_rate/Ch_0/Data/heart_rate'), false))
        THEN 'incomplete_hr'
      WHEN coalesce(list_contains(i.groups, 'Heart_rate'), false)
           AND coalesce(st.hr_t_len, 0) <> coalesce(st.hr_v_len, 0) THEN 'length_mismatch'
      WHEN coalesce(list_contains(i.groups, 'Step_count'), false)
           AND NOT coalesce(list_contains(i.datasets, 'Step_count/Ch_0/Data/t'), false)
        THEN 'incomplete_steps'
      WHEN st.first_m IS NULL THEN 'empty_acc'
      WHEN (st.last_m - st.first_m) * 60 > 366 * 86400 THEN 'span_too_long'
    END AS reason
  FROM inputs i LEFT JOIN st USING (recording_id)
)
SELECT recording_id, reason IS NULL AS valid, reason FROM j
