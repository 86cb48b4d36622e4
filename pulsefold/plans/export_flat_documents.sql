-- uses: flat_manifest
SELECT * FROM flat_manifest
