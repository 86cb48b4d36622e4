SELECT recording_id, coalesce(attr_text, 'unknown') AS device_id
FROM recordings WHERE layout = 'flat'
