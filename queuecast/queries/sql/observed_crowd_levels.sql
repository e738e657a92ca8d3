SELECT * EXCLUDE (source, n_obs), 'CL' || crowd_level AS crowd_label FROM daily_levels_by_source WHERE source = 'facts'
