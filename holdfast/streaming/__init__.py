"""Structured Streaming jobs that apply the batch operators to incoming rows and incrementally update tables."""
