"""Jobs: each takes a session and a data folder and returns the DataFrame it computes."""
