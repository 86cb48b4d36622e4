-- uses: daily_steps_all_layouts
SELECT * FROM daily_steps_all_layouts
