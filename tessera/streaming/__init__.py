"""Structured Streaming jobs that apply extract files as they arrive."""
