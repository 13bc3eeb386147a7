"""End-to-end jobs that compose operators, persist results and write reports."""
