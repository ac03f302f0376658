"""Structured Streaming jobs that keep pickups, counts and hot cells current."""
