"""Structured Streaming jobs: the continuous profiler (one keyed stateful
step for card activity, velocity and per-window counts with the late-data
rule), and streaming ingest of feeds."""
