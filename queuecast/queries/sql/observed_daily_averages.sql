SELECT * EXCLUDE (source, crowd_level) FROM daily_levels_by_source WHERE source = 'facts'
