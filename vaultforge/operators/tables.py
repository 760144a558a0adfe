"""Table writes: create, append, overwrite and read back Parquet tables.

A ``TableStore`` is a folder of tables, one sub-folder each.  Row counts of
written tables come from the Parquet footers when read back.  Vault tables
are partitioned by the date of ``load_dt``, as the warehouse layout asks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOAD_DATE = "load_date"


class TableStore:
    """Parquet tables under one base folder (a layer such as staging or dwh)."""

    #: Schemas of the partitioned tables written so far, by path: an empty one has no file that holds its schema.
    schemas: dict[str, StructType] = {}

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self.written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return p.getFileSystem(conf).exists(p)

    def drop(self, name: str) -> None:
        """Remove a table, if present; only one that this store has written."""
        if not self.exists(name):
            return
        if name not in self.written:
            raise ValueError(f"{name} was not written by this store")
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
        self.written.remove(name)
        self.schemas.pop(self.path(name), None)

    def recreate(self, name: str, schema: StructType | str, partition_by: Sequence[str] = ()) -> None:
        """Replace the table with an empty one of the given schema."""
        empty = self.spark.createDataFrame([], schema)
        self.written.add(name)
        w = empty.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
            self.schemas[self.path(name)] = empty.schema
        w.parquet(self.path(name))

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Append rows to the table."""
        if not self.exists(name):
            self.written.add(name)
        w = df.write.mode("append")
        if partition_by:
            w = w.partitionBy(*partition_by)
            self.schemas[self.path(name)] = df.schema
        w.parquet(self.path(name))

    def replace(self, name: str, df: DataFrame) -> int:
        """Truncate and reload a table; return the rows loaded, counted from the files."""
        self.overwrite(name, df)
        return self.read(name).count()

    def overwrite(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Replace the table's contents.  ``df`` must not read the same table."""
        self.written.add(name)
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
            self.schemas[self.path(name)] = df.schema
        w.parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        known = self.schemas.get(self.path(name))
        reader = self.spark.read.schema(known) if known else self.spark.read
        return reader.parquet(self.path(name))


def with_load_date(df: DataFrame) -> DataFrame:
    """Add the day partition column of a vault table."""
    return df.withColumn(LOAD_DATE, F.to_date("load_dt"))
