"""Table scans, landed-text ingestion and sinks."""
