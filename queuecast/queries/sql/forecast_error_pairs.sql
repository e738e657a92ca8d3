SELECT * EXCLUDE source FROM error_pairs_by_source WHERE source = 'facts'
