"""Structured Streaming jobs.

None of them sets a watermark: meters buffer readings during outages and deliver them weeks
late, and this late-arriving data must not be dropped.
"""
