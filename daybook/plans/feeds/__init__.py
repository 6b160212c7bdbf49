"""Fetch and validate provider responses, and parse quotes, rates and coin lists from them.

A feed is an hourly ingestion job. A run is one scheduled execution of a feed, and a payload is
one response to a request made during that run.
"""
