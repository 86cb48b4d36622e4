-- uses: grouped_manifest, flat_manifest
SELECT layout, result, reason, count(*) AS n FROM (
  SELECT 'grouped' AS layout, result, reason FROM grouped_manifest
  UNION ALL SELECT 'flat', result, reason FROM flat_manifest
) GROUP BY ALL
