"""End-to-end jobs: each takes a session and a data folder, runs one
profiling, ingest, store, scoring or monitoring job, writes its tables and
side outputs, and returns the result as a DataFrame."""
