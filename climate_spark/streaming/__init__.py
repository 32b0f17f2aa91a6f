"""Structured Streaming versions of the ingest and refresh jobs.

Each stream reads appended Parquet files, keeps its progress in a checkpoint
folder and does its writes in ``foreachBatch``. Every batch write is keyed
by the batch id or is an idempotent merge, so a replayed batch after a
restart neither loses nor repeats rows. No watermark is used: corrections
of any age must still apply.
"""
