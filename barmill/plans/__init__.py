"""Batch ETL jobs for report generation and table maintenance."""
