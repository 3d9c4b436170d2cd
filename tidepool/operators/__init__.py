"""Relational and time operators built from Spark's DataFrame API.

- ``joins``: equi-joins, a broadcast join behind a measured size, last-match lookups
- ``aggregates``: arg-max rows, grouped reductions, distinct counts, ordered lists and folds
- ``topk``: global top-k with ranks
- ``windows``: tumbling and sliding windows, whole-window value processing
- ``sessions``: gap sessions spread over time chunks
- ``lateness``: per-line watermarks by a distributed prefix scan, late/kept classification
- ``sketches``: HyperLogLog distinct counts, quantiles, heavy hitters
- ``custom``: user logic over Arrow batches with per-task setup, combinable group reduces,
  sorting within partitions
"""
