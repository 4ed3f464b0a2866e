"""Structured Streaming jobs: routing, loading, auditing, the speed layer."""
