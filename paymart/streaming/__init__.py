"""Structured Streaming jobs over batch files as they land in the object store.

Files are read as a stream of text lines in landing order (the file source
orders by modification time); every micro-batch holds whole files, so each
line is bound to its own file's header inside the batch.  Sinks are written
from foreachBatch, keyed by the micro-batch id: a replayed batch overwrites
exactly what it wrote before, which with the checkpointed source offsets gives
exactly-once results across stops and restarts.
"""
