"""Domain-independent DataFrame transformations.

Each operator stays parallel under data skew, where one key has a large share of the rows.
"""
