WITH p AS (
  SELECT recording_id, string_split(regexp_replace(path, '^\s+|\s+$', '', 'g'), '/') AS parts
  FROM recordings WHERE layout = 'grouped'
), q AS (
  SELECT recording_id, len(parts) AS n, parts[-1] AS e, parts[-2] AS d, parts[-4] AS b, parts[-5] AS a,
         regexp_replace(parts[-1], '^(\.*[^.].*)\.[^.]*$', '\1', 's') AS stem
  FROM p
)
SELECT recording_id,
       CASE WHEN n >= 5 THEN regexp_extract(d, '[^:]*$') ELSE 'InvalidPINfolder' END AS id,
       CASE WHEN n >= 5 THEN a || '-' || b || '-' || replace(d, ':', '-') || '_' || stem || '.json'
            ELSE '20240102_030405_' || stem || '.json' END AS name
FROM q
