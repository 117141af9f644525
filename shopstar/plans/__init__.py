"""End-to-end plans: the batch ETL, the feed load and the incremental fact."""
