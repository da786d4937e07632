"""Structured Streaming jobs that keep the silver and gold tables current as data lands.

Each job reads a landing folder as a file stream, keeps per-key state in
Spark's checkpointed state store, and writes each micro-batch through
``foreachBatch`` into a table partitioned by batch id.  Writing a batch id
replaces that partition, so a micro-batch replayed after a failure rewrites
its own output instead of adding to it; together with the checkpoint this
gives exactly-once tables.  Readers resolve the current row per key from the
batch partitions (merge on read).
"""
