"""End-to-end jobs that chain loading, storage, catalog tables and reports."""
