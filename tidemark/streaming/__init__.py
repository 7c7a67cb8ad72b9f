"""Continuous, resumable versions of the jobs, built on Structured Streaming."""
