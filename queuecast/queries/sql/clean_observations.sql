SELECT * EXCLUDE source FROM observations_by_source WHERE source = 'facts'
