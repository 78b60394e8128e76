"""Readers and writers at the edges of the jobs: Parquet tables, CSV files,
the click topic (Kafka or a landed folder), and versioned keyed tables."""
