"""Structured Streaming jobs for the live feed and incoming CSV files.

No job uses a watermark: payments can arrive months late, and deduplication state never expires. Results are
independent of micro-batch boundaries and arrival order, and a stopped job resumes from its checkpoint.
"""
