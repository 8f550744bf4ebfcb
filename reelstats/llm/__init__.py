"""Operators that prepare and clean text corpora for training language models."""
