"""Structured Streaming jobs that incrementally update their output tables as reports arrive.

Reports are snapshots that can be revised weeks later. A streaming sum would double-count them and a
watermark would drop late revisions, so these jobs keep their state in date-partitioned tables instead.
"""
