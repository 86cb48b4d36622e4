-- uses: output_paths
SELECT path, layout, count(*) AS n_recordings, list_sort(list(recording_id)) AS recording_ids
FROM output_paths GROUP BY path, layout HAVING count(*) >= 2
