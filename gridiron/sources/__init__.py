"""Typed table loaders, season ingest and published-report readers."""
