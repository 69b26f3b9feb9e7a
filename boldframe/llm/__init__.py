"""Operators that prepare text and embedding collections for training language models."""
