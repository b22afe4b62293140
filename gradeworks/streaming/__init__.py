"""Structured Streaming jobs that keep stored tables up to date.

Each job stores its tables and its checkpoint in one folder. When restarted on that folder it resumes
from the checkpoint, and its result is independent of batch boundaries and arrival order.
"""
