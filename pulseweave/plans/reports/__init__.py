"""Daily reporting jobs."""
