"""Continuous loading of landed payloads with Structured Streaming."""
