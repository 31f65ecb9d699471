"""DataFrame-to-DataFrame operators: routing, joins, sampling, profiling, counters and rows."""
