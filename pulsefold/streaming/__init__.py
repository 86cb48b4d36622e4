"""Structured Streaming jobs: minute tables kept current as samples arrive,
continuous discovery of landed objects and continuous export."""
