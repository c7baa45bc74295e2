"""Structured Streaming versions of the keyed loads and feed reports."""
