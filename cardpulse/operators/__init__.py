"""DataFrame operators: validation, card activity, window counts, the
profile history and snapshot, assembly routes, scoring, the store upsert and
feed monitoring."""
