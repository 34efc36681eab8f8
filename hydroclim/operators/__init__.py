"""DataFrame-to-DataFrame operators: ingestion, stations, merge, climatology,
summaries, satellite backfill and payload quality."""
