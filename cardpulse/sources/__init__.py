"""Readers and writers: parquet tables, keyed feed archives (Kafka's column
layout), CSV upload lines, HTTP request bodies and the JSON sinks."""
