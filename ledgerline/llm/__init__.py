"""Operators that prepare text for training language models: scoring, token
counts, quality, duplicates, source mixing, secrets, vector search and
tokenising."""
