"""Structured Streaming jobs: archive, watermarked totals, sessions, supervision."""
