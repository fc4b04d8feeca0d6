"""Structured Streaming jobs: CSV deliveries as they land, and the revision feed."""
