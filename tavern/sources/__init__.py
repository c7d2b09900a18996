"""Readers and writers: the message log, the request log, dimensions and landed tables."""
