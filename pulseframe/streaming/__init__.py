"""Structured Streaming jobs that keep curated tables current."""
