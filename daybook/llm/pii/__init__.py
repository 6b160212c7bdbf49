"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

High-recall patterns generate overlapping spans (`candidates`), boosted trees score each by format
and context (`features`, `model`), and calibrated thresholds select what to redact (`redaction`).
"""
