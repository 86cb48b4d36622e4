SELECT recording_id,
       CASE WHEN attr_kind IN ('str', 'bytes', 'float64') THEN attr_text ELSE 'InvalidPIN' END AS pwid
FROM recordings WHERE layout = 'grouped'
