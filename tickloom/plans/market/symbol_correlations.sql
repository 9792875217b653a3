SELECT * FROM return_correlations WHERE abs(correlation) >= 0.5
