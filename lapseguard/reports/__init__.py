"""Read-only reports. Each takes the location of the input tables and returns a lazy DataFrame."""
