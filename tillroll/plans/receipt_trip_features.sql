-- Per-trip features, as a DuckDB check of the Spark job.
WITH {trips_common}
SELECT * FROM trip_features
