"""Jobs that train on historical data: wait-time models, backtests and clustering."""
