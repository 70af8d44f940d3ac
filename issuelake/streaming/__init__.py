"""Structured Streaming loads of landed issue payloads."""
