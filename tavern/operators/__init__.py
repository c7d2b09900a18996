"""Reusable DataFrame operators: ordered scans that survive hot keys, log
ordering, sessions, sketches, graph algorithms and models."""
