"""Sales ticket processing: deduplication, product attribution and data quality audits."""
