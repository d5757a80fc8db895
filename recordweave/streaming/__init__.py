"""Structured Streaming jobs: exactly-once landing, feed integration and status sync as data arrives."""
