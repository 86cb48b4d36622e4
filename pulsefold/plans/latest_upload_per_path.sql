SELECT path, count(*) AS n_uploads, min(uploaded_at) AS first_uploaded_at,
       max(uploaded_at) AS last_uploaded_at,
       arg_max(recording_id, (uploaded_at, recording_id)) AS latest_recording_id
FROM recordings GROUP BY path
