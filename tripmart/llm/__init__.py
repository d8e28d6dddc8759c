"""Operators that prepare large text and embedding collections for training language models."""
