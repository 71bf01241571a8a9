"""Structured Streaming versions of the intake jobs.

Each job reads its source incrementally with a fixed schema, keeps its
progress in a checkpoint and writes to a file sink, whose commit log makes
every input row's output appear exactly once however often the job is
stopped and restarted.  ``run_available`` processes what has arrived and
stops, which is how a scheduler runs intake every few minutes; the same
query runs continuously with a processing-time trigger instead.
"""
