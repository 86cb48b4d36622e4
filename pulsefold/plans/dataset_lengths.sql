WITH listed AS (
  SELECT recording_id, layout, unnest(datasets) AS dataset
  FROM recordings WHERE decode_error IS NULL
), g AS (
  SELECT recording_id, 'grouped' AS layout, s.sensor || '/Ch_0/Data/t' AS dataset, count(t) AS length
  FROM grouped_samples s WHERE sensor IN ('Accelerometer', 'Heart_rate', 'Step_count') GROUP BY 1, 2, 3
  UNION ALL
  SELECT recording_id, 'grouped', 'Heart_rate/Ch_0/Data/heart_rate', count(value)
  FROM grouped_samples WHERE sensor = 'Heart_rate' GROUP BY 1
  UNION ALL
  SELECT recording_id, 'grouped', 'Step_count/Ch_0/Data/steps', count(value)
  FROM grouped_samples WHERE sensor = 'Step_count' GROUP BY 1
), f AS (
  SELECT recording_id, 'flat' AS layout, unnest(['timestamps', 'HR', 'Steps', 'X', 'Y', 'Z']) AS dataset,
         unnest([count(timestamps), count("HR"), count("Steps"), count("X"), count("Y"), count("Z")]) AS length
  FROM flat_samples GROUP BY recording_id
)
SELECT l.recording_id, l.dataset, coalesce(x.length, 0) AS length
FROM listed l LEFT JOIN (SELECT * FROM g UNION ALL SELECT * FROM f) x
  ON x.recording_id = l.recording_id AND x.layout = l.layout AND x.dataset = l.dataset
WHERE (l.layout = 'grouped' AND l.dataset IN ('Accelerometer/Ch_0/Data/t', 'Heart_rate/Ch_0/Data/t',
        'Heart_rate/Ch_0/Data/heart_rate', 'Step_count/Ch_0/Data/t', 'Step_count/Ch_0/Data/steps'))
   OR (l.layout = 'flat' AND l.dataset IN ('timestamps', 'HR', 'Steps', 'X', 'Y', 'Z'))
