"""Jobs: each takes a session and the folder of input tables and returns its result."""
