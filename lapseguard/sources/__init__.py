"""Table readers, and writers that make an interrupted job safe to rerun."""
