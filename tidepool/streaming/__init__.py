"""Streaming forms of the jobs: the same DataFrame transforms on ``readStream`` input.

Every job takes a streaming DataFrame of raw rows (from files, a socket, Kafka or Spark's rate
source) plus output and checkpoint locations, and returns the started ``StreamingQuery``. Sinks
are either Spark's exactly-once file sinks or ``foreachBatch`` writers that key their output by
batch id, so a batch replayed after a failure overwrites its own output instead of repeating it.
"""
