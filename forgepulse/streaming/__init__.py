"""Structured Streaming jobs that update tables incrementally.

The jobs use no watermarks, because events can arrive days late and must not be dropped. Each job
stores its checkpoint under its table's location and resumes without losing or duplicating rows.
"""
