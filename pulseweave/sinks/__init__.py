"""Output sinks: file-based tables, database tables, and the alert and report stores built on them."""
