"""Column expressions: time, numbers, symbols, the message format, detection rules and constraints."""
