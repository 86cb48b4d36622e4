WITH inputs AS (
  SELECT * FROM recordings WHERE layout = 'flat' AND path LIKE '%.hdf5'
), st AS (
  SELECT recording_id, count(timestamps) AS a, count("HR") AS b, count("Steps") AS c,
         count("X") AS d, count("Y") AS e, count("Z") AS f
  FROM flat_samples GROUP BY recording_id
), j AS (
  SELECT i.recording_id,
    CASE
      WHEN i.decode_error IS NOT NULL THEN 'decode_error'
      WHEN NOT (coalesce(list_contains(i.datasets, 'timestamps'), false)
                AND coalesce(list_contains(i.datasets, 'HR'), false)
                AND coalesce(list_contains(i.datasets, 'Steps'), false)
                AND coalesce(list_contains(i.datasets, 'X'), false)
                AND coalesce(list_contains(i.datasets, 'Y'), false)
                AND coalesce(list_contains(i.datasets, 'Z'), false)) THEN 'missing_dataset'
      WHEN greatest(coalesce(a, 0), coalesce(b, 0), coalesce(c, 0), coalesce(d, 0), coalesce(e, 0), coalesce(f, 0))
           <> least(coalesce(a, 0), coalesce(b, 0), coalesce(c, 0), coalesce(d, 0), coalesce(e, 0), coalesce(f, 0))
        THEN 'length_mismatch'
    END AS reason
  FROM inputs i LEFT JOIN st USING (recording_id)
)
SELECT recording_id, reason IS NULL AS valid, reason FROM j
