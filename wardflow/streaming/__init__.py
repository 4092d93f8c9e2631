"""Structured Streaming jobs: landing extracts and running aggregates that survive restarts."""
