"""Streaming jobs: merging movie drops into the modeled table."""
