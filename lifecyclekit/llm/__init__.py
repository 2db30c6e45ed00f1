"""Operators that prepare text corpora, web pages and dialogues for training language models."""
