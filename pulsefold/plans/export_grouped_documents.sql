-- uses: grouped_manifest
SELECT * FROM grouped_manifest
