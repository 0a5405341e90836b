"""Long-running Structured Streaming jobs.

Each job reads record topics as streams, keeps its state in the checkpoint folder, and
writes its results so that a restart neither loses nor repeats output: file sinks are
exactly-once, and ``foreachBatch`` sinks overwrite one folder per batch id, so a retried
batch replaces its own earlier attempt.  The job functions run the stream until the
available input is processed and return the result table they wrote.
"""
