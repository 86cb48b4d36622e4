-- uses: zip_flat_samples
SELECT recording_id,
       make_timestamp(CAST(floor(t / 60) AS BIGINT) * 60000000
                      - CASE WHEN floor(t / 60) * 60 > t THEN 60000000 ELSE 0 END) AS minute,
       avg(heart_rate) AS hr_mean, avg(x) AS x_mean, avg(y) AS y_mean, avg(z) AS z_mean,
       coalesce(sum(steps), 0) AS steps_sum, count(*) AS n_samples
FROM zip_flat_samples WHERE t IS NOT NULL GROUP BY 1, 2
