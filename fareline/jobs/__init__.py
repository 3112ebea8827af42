"""Runnable jobs: each takes a Spark session and a source folder (plus
optional parameters) and returns the job's result as a DataFrame."""
