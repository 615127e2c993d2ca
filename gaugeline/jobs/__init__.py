"""Batch ETL jobs. Rerunning a job does not duplicate its output."""
