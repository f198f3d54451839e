"""cardpulse: customer transaction profiling and scoring on Apache Spark.

The library turns a stream or table of card payments into per-customer
profiles (window counts, card activity, lifetime spend), publishes them,
and scores them with a pluggable model.  Every job is a DataFrame plan;
see the README for the module map.
"""

__all__ = ["schemas"]
