"""Structured Streaming versions of the recurring jobs.

Late data is processed unless a lateness limit is set, and results do not depend on batch sizes or
restarts. Most streams store their state in their own partitioned tables, so a micro-batch reads
only the affected days and no state accumulates in executor memory.
"""
