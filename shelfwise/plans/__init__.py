"""Multi-step jobs: wide reports, receipt ingestion, loads, merges and layouts."""
