"""Keeping tables current as extracts arrive: Structured Streaming and batch merges.

Stream jobs read an extract folder as a file stream, keep their progress
and operator state in a checkpoint folder (so a stopped or failed run
resumes where it left off) and write to persisted tables.  Tables keyed by
an id are upserted batch by batch with ``merge_into``, which rewrites only
the hash buckets a batch touches and is idempotent, so a micro-batch that
Spark replays after a failure changes nothing the second time.
"""
