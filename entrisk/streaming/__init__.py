"""Structured Streaming versions of the per-company feature jobs."""
