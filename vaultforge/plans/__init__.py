"""Jobs of the warehouse, each a function of (spark, folder) -> DataFrame.

``folder`` holds the input tables as ``<name>.parquet``.  Jobs that write
put their tables in a fresh folder under the session's shared
``spark.checkpoint.dir`` and return what they read back.
"""
