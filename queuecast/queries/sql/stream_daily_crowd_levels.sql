SELECT * EXCLUDE source FROM daily_levels_by_source WHERE source = 'arrivals'
