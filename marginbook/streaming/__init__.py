"""Structured Streaming jobs that incrementally update stored tables.

Each ``keep_*`` function starts a query that stores its checkpoint and tables in one folder. By
default it processes all available data and stops; with ``every="1 minute"`` it keeps running.
When restarted on the same folder, it resumes from the checkpoint with exactly-once semantics.

None of the jobs uses a watermark, because deals can arrive years late and must still be counted.
"""
