"""Batch jobs: transformation pipelines that write their results to storage."""
