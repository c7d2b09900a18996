"""Structured Streaming jobs: live landing, live aggregates and live counters.

Every job reads the log (or the request log) as a stream from its earliest
record, keeps its progress in a checkpoint, and writes output that a restart
neither loses nor repeats.  Registered query functions run a job to the end
of the available input (``availableNow``) and return its final table;
``start_*`` functions run the same jobs on a processing-time trigger.
"""
