-- uses: validate_grouped
SELECT s.recording_id,
       make_timestamp(CAST(floor(s.t / 60) AS BIGINT) * 60000000
                      - CASE WHEN floor(s.t / 60) * 60 > s.t THEN 60000000 ELSE 0 END) AS minute,
       avg(s.value) AS heart_rate_mean, count(*) AS n_samples
FROM (SELECT * FROM grouped_samples
      WHERE sensor = 'Heart_rate' AND t IS NOT NULL AND CAST(t AS VARCHAR) NOT LIKE '%nan'
        AND value IS NOT NULL AND CAST(value AS VARCHAR) NOT LIKE '%nan') s
JOIN validate_grouped v ON v.recording_id = s.recording_id AND v.valid
GROUP BY 1, 2
