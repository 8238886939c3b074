"""Structured Streaming versions of the jobs that maintain results as data arrives."""
