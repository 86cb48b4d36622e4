-- uses: downsample_flat
SELECT * FROM downsample_flat
