"""Batch jobs over the lake of classified windows."""
