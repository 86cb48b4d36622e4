-- uses: validate_grouped
WITH s AS (
  SELECT recording_id, value, synced_at,
         make_timestamp(CAST(floor(t / 60) AS BIGINT) * 60000000
                        - CASE WHEN floor(t / 60) * 60 > t THEN 60000000 ELSE 0 END) AS minute
  FROM grouped_samples
  WHERE sensor = 'Heart_rate' AND t IS NOT NULL AND CAST(t AS VARCHAR) NOT LIKE '%nan'
    AND value IS NOT NULL AND CAST(value AS VARCHAR) NOT LIKE '%nan'
), k AS (
  SELECT *, epoch_us(synced_at) > epoch_us(minute) + 60000000 + 86400000000 AS late FROM s
)
SELECT k.recording_id, k.minute,
       CAST(round_even(avg(value) FILTER (WHERE NOT late), 0) AS BIGINT) AS heart_rate,
       count(*) FILTER (WHERE NOT late) AS n_on_time, count(*) FILTER (WHERE late) AS n_late
FROM k JOIN validate_grouped v ON v.recording_id = k.recording_id AND v.valid
GROUP BY 1, 2
