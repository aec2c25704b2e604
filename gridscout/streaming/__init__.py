"""Structured Streaming forms of the note jobs.

The note feed arrives as files, one or more per fetch run, in a landing
folder. Each job reads that folder as a file stream and handles every
micro-batch with ``foreachBatch``; its state lives in a versioned snapshot
store keyed by the batch id, so a batch replayed after a restart writes a
new attempt of the same version (readers take the latest committed one) and
never applies twice.
"""

__all__ = [
           ]
