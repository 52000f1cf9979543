"""Structured Streaming jobs over landing folders of exports, notes and CSV snapshots.

Every job reads its folder with a declared schema, runs with a checkpoint
folder (so a stopped job resumes where it left off and each input file is
processed once) and writes micro-batches through ``foreachBatch`` into a
folder per batch id. Rewriting a batch's folder is idempotent, so a batch
replayed after a failure replaces its own earlier output instead of adding
to it: every input row takes effect exactly once.
"""
