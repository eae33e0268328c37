"""File ingestion and table export jobs."""
