"""Structured Streaming jobs: live rule counts, latest vitals, the curated panel."""
