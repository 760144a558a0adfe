"""Structured Streaming forms of the scheduled loads.

Deliveries arrive as Parquet files of landing rows in a feed folder; each
micro-batch is handled by ``foreachBatch`` with the same batch operators
the scheduled jobs use.  Every table a stream writes is partitioned by
micro-batch id and written with dynamic partition overwrite, and every
"already present" test reads only earlier batches, so a replayed batch
rewrites exactly what it wrote before: restarts neither lose nor repeat
rows.
"""
