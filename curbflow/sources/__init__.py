"""I/O for datasets, text files, messages, topics, result tables and scratch storage."""
