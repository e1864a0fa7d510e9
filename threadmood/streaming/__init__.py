"""Structured Streaming jobs.

Each job stores its tables and checkpoints under one directory. ``start`` returns the running
queries. Restarting with the same directory resumes without losing or duplicating rows.
"""
