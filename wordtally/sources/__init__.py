"""Readers: stored tables, topic streams and text files."""
