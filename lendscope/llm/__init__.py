"""Operators that prepare training text: search, mixing, deduplication, scoring, packing."""
