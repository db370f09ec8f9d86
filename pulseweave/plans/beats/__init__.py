"""Rhythm analysis on the annotated beats of stored recordings."""
