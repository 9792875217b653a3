-- For each horizon, how far the ends of a tick's windows lie after the start of its 10 s slot.
SELECT *, unnest(generate_series(10000000, span, 10000000)) AS ahead FROM horizons
