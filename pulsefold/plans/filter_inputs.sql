SELECT DISTINCT file_id, path,
       (lower(path) LIKE '%.h5' OR lower(path) LIKE '%.hdf5') AS grouped_accepted,
       path LIKE '%.hdf5' AS flat_accepted
FROM landing_files
