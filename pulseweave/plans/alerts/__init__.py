"""Batch jobs over the alert table."""
