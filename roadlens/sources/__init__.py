"""Sources: stored tables, positional text lines and header CSV files."""
