"""Structured Streaming versions of the live indicators and the file ingest.

Every query keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off. Aggregates keep one state row per key and
write a full snapshot per micro-batch from ``foreachBatch`` into that
batch's own folder, overwritten if the batch is replayed (the only
folder ever replaced is the one the query wrote for that micro-batch), so
a replay after a failure never counts a row twice; readers read only the
latest snapshot. Overdue alerts keep their progress in such folders too; single-bid
alerts use the file sink, which is exactly-once by itself.
"""
