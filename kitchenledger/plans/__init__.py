"""Analytics: each takes DataFrames and returns a DataFrame, plus a job that
scans the raw tables under a root folder and runs it."""
