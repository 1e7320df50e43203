"""Structured Streaming jobs.

Each ``start_`` function takes a streaming DataFrame and a folder, stores its tables and checkpoint
in that folder, and returns the running query. Restarting with the same folder resumes from the checkpoint.
"""
