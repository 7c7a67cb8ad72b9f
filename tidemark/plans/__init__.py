"""End-to-end batch jobs that orchestrate what is written and in which order."""
