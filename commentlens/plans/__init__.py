"""Jobs: each takes the session and the folder of input tables and returns a DataFrame."""
