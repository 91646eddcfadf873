"""Structured Streaming jobs: views and repair lines kept current as rows arrive."""
