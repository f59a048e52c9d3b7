"""Structured Streaming jobs that keep stored tables current as landed rows arrive.

Every job reads a landed table as a file stream with its declared schema and
processes micro-batches in ``foreachBatch``. Each batch's writes are keyed by
the batch id, and merges are order-independent (earliest or newest wins by
the data's own timestamps), so replays, restarts and late rows leave the
final tables equal to the batch jobs' answers.
"""
