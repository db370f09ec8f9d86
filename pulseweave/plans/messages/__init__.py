"""Batch jobs over the device message log."""
