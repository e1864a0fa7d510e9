"""Batch jobs that read and write directories. No job overwrites or deletes existing data."""
