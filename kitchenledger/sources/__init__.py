"""Reading the raw tables and publishing result tables."""
