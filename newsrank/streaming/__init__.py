"""Structured Streaming jobs that incrementally update warehouse tables.

Each job returns a started query. Without `interval` it processes the available data and stops; with
one it keeps running. When restarted on the same warehouse, it resumes from its checkpoint. No job
uses a watermark: each row is counted once, no matter how late it arrives or is redelivered.
"""
