"""Structured Streaming jobs: facts kept current while raw rows keep landing."""
