"""Structured Streaming jobs: live team figures, corrections and report refresh."""
