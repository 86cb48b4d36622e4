-- uses: validate_flat
SELECT s.recording_id, s.pos,
       CASE WHEN CAST(s.timestamps AS VARCHAR) LIKE '%nan' THEN NULL ELSE s.timestamps END AS t,
       CASE WHEN CAST(s."HR" AS VARCHAR) LIKE '%nan' THEN NULL ELSE s."HR" END AS heart_rate,
       CASE WHEN CAST(s."Steps" AS VARCHAR) LIKE '%nan' THEN NULL ELSE s."Steps" END AS steps,
       CASE WHEN CAST(s."X" AS VARCHAR) LIKE '%nan' THEN NULL ELSE s."X" END AS x,
       CASE WHEN CAST(s."Y" AS VARCHAR) LIKE '%nan' THEN NULL ELSE s."Y" END AS y,
       CASE WHEN CAST(s."Z" AS VARCHAR) LIKE '%nan' THEN NULL ELSE s."Z" END AS z
FROM flat_samples s JOIN validate_flat v ON v.recording_id = s.recording_id AND v.valid
