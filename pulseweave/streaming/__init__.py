"""Structured Streaming jobs.

Each job stores its checkpoint and outputs under one folder and resumes from there. With ``trigger_s=None``, a job
processes all available data and stops. The ``(spark, data_dir)`` queries use this mode to run over stored tables.
"""
