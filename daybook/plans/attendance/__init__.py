"""Attendance records (one per stay) and the summaries, audits and predictions built on them."""
