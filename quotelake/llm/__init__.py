"""Operators that turn a raw text corpus into training data: scoring, filtering, deduplication, mixing, encoding.

Nothing else in the library imports this package. Each operator selects only the columns it needs, so extra input
columns cannot cause name collisions. Row-wise operators return one output row per input row, regardless of id.
Cross-row operators use the id as a key, so they first deduplicate with ``corpus.deduplicate_by_id``.
"""
