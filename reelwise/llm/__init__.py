"""Operators that prepare text, web pages and conversations for training language models."""
