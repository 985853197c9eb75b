"""Structured Streaming jobs: extracts and score files ingested as they land.

Every job runs a file stream with ``foreachBatch``. A micro-batch writes its
output to its own folder ``batch_id=<n>`` (overwritten if the batch is
replayed after a restart), so each batch's effect happens exactly once; the
current table is the latest row per key over those folders. Which of two rows
for one key wins is decided by the file it came from (modification time, then
name), never by which micro-batch happened to read it.
"""
