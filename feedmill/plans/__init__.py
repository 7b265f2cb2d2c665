"""Batch jobs: publishing, reports, metrics and table maintenance."""
