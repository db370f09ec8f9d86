"""Data sources: tables, the recording archive, the device topic and the shared workspace."""
