"""Streaming jobs that process all data received since their last run, then stop.

Each job stores its checkpoint and tables in one directory. Rerun it with that directory to resume.
Late data is never dropped, and results do not depend on arrival order, batching or restarts.
"""
