"""Web archive (WARC, ISO 28500) support: records, content-addressed storage and file I/O.

A record consists of its `head` (all bytes before the payload), the payload and two CRLFs.
"""
