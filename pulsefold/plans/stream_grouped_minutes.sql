-- uses: downsample_grouped
SELECT * FROM downsample_grouped
