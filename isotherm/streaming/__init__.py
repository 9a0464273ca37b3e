"""Incremental jobs over the landing stream.

Every job is a Structured Streaming query whose progress lives in a
checkpoint folder.  Micro-batches are merged into tables with idempotent,
keyed writes, so a micro-batch replayed after a failure changes nothing and
a restarted query neither loses nor doubles records.  No watermark is used:
late records of any age still count, and the stored tables are the state.
"""
