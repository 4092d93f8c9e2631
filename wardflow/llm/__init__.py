"""Preparing text for training language models: cleaning, dedup, mixing, sharding, formatting."""
