"""Batch jobs that ingest directory listings from API endpoints and build the bronze, silver and gold layers."""
