"""Delivered delimited files: split into records, parse fields, type or reject.

A delivery is a whole file, either in a row ``(file_name, target,
delivered_at, body)`` or stored in a folder.  A stored file is read in parts,
as many as its size asks for, so no task needs the whole of it.

Parsing is plain Spark SQL:

1. A file gives its physical lines, numbered within parts of bounded size.
2. A line starts a record if an even number of double quotes comes before it.
   Each part counts its quotes and records for both cases, whether it begins
   inside quotes or not.  Running totals over the parts of a file, a few
   numbers each, then tell which case holds and how many records came before.
3. The lines of each record are joined again, also where it runs over the end
   of a part.
4. One regular expression with possessive quantifiers splits a record into
   fields outside quotes (linear time, no backtracking).
5. Field rules (integers, timestamps, booleans, byte widths) are built-in
   expressions; the first failed rule becomes the reject reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultforge.functions.text import cut_utf8, is_int_text, is_ts_text, parse_bool

LANDING_SCHEMA = "file_name string, target string, delivered_at timestamp_ntz, body string"


#: What is known of a delivery, on each of its lines and records.
DELIVERY = ("delivery_id", "file_name", "target", "delivered_at")
#: Lines of a delivered body that are numbered together.
PART_LINES = 100_000


def body_lines(deliveries: DataFrame, part_lines: int = PART_LINES) -> DataFrame:
    """The lines of bodies held in a table, in parts of ``part_lines``; each row is a delivery of its own."""
    named = deliveries.select(F.monotonically_increasing_id().alias("delivery_id"), *DELIVERY[1:], "body")
    lines = named.select(*DELIVERY, F.posexplode(F.split("body", "\n", -1)).alias("line_no", "line"))
    return lines.withColumn("part", F.expr(f"line_no div {part_lines}"))


def files_in(spark: SparkSession, folder: str) -> DataFrame:
    """``name, modified_at`` of every file below a folder that is not empty, without reading the files."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return files.select(F.col("_metadata.file_name").alias("name"), F.col("_metadata.file_modification_time").alias("modified_at"))


def stored_lines(spark: SparkSession, folder: str, deliveries: DataFrame) -> DataFrame:
    """The lines of files stored under any Hadoop path or object-store URI, in the parts that Spark reads them in.

    ``deliveries`` has the ``name`` of each file, which no other file below
    ``folder`` may have, and its ``file_name``, ``target`` and
    ``delivered_at``.  Files that it does not name are left out.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(folder, lineSep="\n").select(
        F.col("_metadata.file_name").alias("delivery_id"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("line_no"),  # grows with the place in a part
        F.col("value").alias("line"),
    )
    return lines.join(deliveries.select(F.col("name").alias("delivery_id"), *DELIVERY[1:]), "delivery_id")


def field_pattern(sep: str) -> str:
    """One field: anything up to the next separator outside double quotes; a last open quote runs to the end."""
    s = "\\" + sep if sep in ".^$|?*+()[]{}\\" else sep
    return f'((?:"[^"]*+(?:"|\\z)|[^{s}"])*+)'


def extract_fields(raw: Column, sep: str) -> Column:
    """The fields of a record, quotes still on.

    The separator is prepended so that every field match starts with one;
    no match is ever empty, so an empty first field is not skipped.
    """
    s = "\\" + sep if sep in ".^$|?*+()[]{}\\" else sep
    return F.regexp_extract_all(F.concat(F.lit(sep), raw), F.lit(f"{s}{field_pattern(sep)}"), 1)


def join_lines(lines: DataFrame, header: bool) -> DataFrame:
    """Records of every delivery, with their position among the data records.

    Columns: those of ``DELIVERY``, ``record_no`` (from 1, header and empty
    records not counted), ``raw`` (the record's text as delivered, without its
    line break) and ``is_header``.
    """
    odd = (F.length("line") - F.length(F.replace(F.col("line"), F.lit('"'), F.lit("")))) % 2
    part = Window.partitionBy("delivery_id", "part").orderBy("line_no")
    before = part.rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("odd", odd).withColumn("turned", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2)
    begins = [((F.col("turned") == side) & ~F.col("line").isin("", "\r")).cast("int") for side in (0, 1)]
    lines = lines.withColumn("begun", F.array(*(F.sum(b).over(part.rowsBetween(Window.unboundedPreceding, 0)) for b in begins)))

    whole = lines.groupBy("delivery_id", "part").agg(F.sum("odd").alias("odd"), *(F.sum(b).alias(f"begun_{side}") for side, b in enumerate(begins)))
    earlier = Window.partitionBy("delivery_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = whole.withColumn("side", (F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2).cast("int"))
    own = F.when(F.col("side") == 0, F.col("begun_0")).otherwise(F.col("begun_1"))
    starts = starts.withColumn("own", own).select("delivery_id", "part", "side", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("so_far"))

    placed = lines.join(starts, ["delivery_id", "part"]).withColumn("record", F.col("so_far") + F.get("begun", F.col("side")))
    empty = (F.col("turned") == F.col("side")) & F.col("line").isin("", "\r")
    parts = F.array_sort(F.collect_list(F.struct("part", "line_no", "line")))
    records = placed.where(~empty).groupBy(*DELIVERY, "record").agg(F.array_join(parts["line"], "\n").alias("raw"))
    return records.select(
        *DELIVERY,
        F.regexp_replace("raw", "\\r\\z", "").alias("raw"),
        (F.lit(header) & (F.col("record") == 1)).alias("is_header"),
        (F.col("record") - int(header)).alias("record_no"),
    )


def split_records(deliveries: DataFrame, header: bool) -> DataFrame:
    """The records of bodies held in a table, as ``join_lines`` gives them."""
    return join_lines(body_lines(deliveries), header)


@dataclass(frozen=True)
class FieldSpec:
    """A delivered field: its type rule and width rule."""

    name: str
    kind: str = "text"  # int, ts, bool or text
    required: bool = False
    max_bytes: int | None = None
    overflow: str = "cut"  # cut to whole characters, or reject
    non_negative: bool = False


@dataclass(frozen=True)
class FileSpec:
    """A delivered file format feeding one staging table."""

    target: str
    table: str
    fields: tuple
    sep: str = ","
    header: bool = True

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]


def field_value(field: Column) -> Column:
    """A field without its quotes; NULL where it is empty."""
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.nullif(F.when(field.rlike(r'(?s)\A"(?:[^"]|"")*"\z'), inner).otherwise(field), F.lit(""))


def _rules(spec: FileSpec, v: list[Column], n: Column) -> Column:
    """The reason of the first failed rule, NULL when the record is good."""
    reason = F.when(
        n != len(spec.fields), F.concat(F.lit("expected "), F.lit(str(len(spec.fields))), F.lit(" fields, got "), n.cast("string"))
    )
    for f, c in zip(spec.fields, v):
        if f.required:
            reason = reason.when(c.isNull(), F.lit(f"empty {f.name}"))
        if f.kind == "int":
            reason = reason.when(c.isNotNull() & ~is_int_text(c), F.lit(f"{f.name} is not a 64-bit integer"))
            if f.non_negative:
                reason = reason.when(c.isNotNull() & (c.try_cast("bigint") < 0), F.lit(f"negative {f.name}"))
        elif f.kind == "ts":
            reason = reason.when(c.isNotNull() & ~is_ts_text(c), F.lit(f"{f.name} is not a valid timestamp"))
        elif f.kind == "bool":
            reason = reason.when(c.isNotNull() & parse_bool(c).isNull(), F.lit(f"{f.name} is not a boolean word"))
        if f.max_bytes is not None and f.overflow == "reject":
            reason = reason.when(F.octet_length(c) > f.max_bytes, F.lit(f"{f.name} over {f.max_bytes} bytes"))
    return reason


def _typed(f: FieldSpec, c: Column) -> Column:
    if f.kind == "int":
        return c.try_cast("bigint").alias(f.name)
    if f.kind == "ts":
        return c.try_cast("timestamp_ntz").alias(f.name)
    if f.kind == "bool":
        return parse_bool(c).alias(f.name)
    if f.max_bytes is not None and f.overflow == "cut":
        return cut_utf8(c, f.max_bytes).alias(f.name)
    return c.alias(f.name)


def parse_records(records: DataFrame, spec: FileSpec) -> DataFrame:
    """Judge every data record; keep the typed row and the reject reason side by side.

    Returns the record metadata, ``reason`` (NULL for a good record) and
    the typed staging columns.
    """
    data = records.where(~F.col("is_header"))
    fields = extract_fields(F.col("raw"), spec.sep)
    data = data.withColumn("_f", fields)
    vals = []
    for i, f in enumerate(spec.fields):
        c = F.get(F.col("_f"), i)
        vals.append(field_value(c).alias(f"_v{i}"))
    data = data.select("*", *vals)
    v = [F.col(f"_v{i}") for i in range(len(spec.fields))]
    reason = _rules(spec, v, F.size("_f"))
    typed = [_typed(f, c) for f, c in zip(spec.fields, v)]
    return data.select(
        "delivery_id", "file_name", "target", "delivered_at", "record_no", "raw",
        reason.alias("reason"), *typed,
    )


def good_rows(parsed: DataFrame, spec: FileSpec) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*spec.names)


def rejects(parsed: DataFrame) -> DataFrame:
    """The reject table rows: source file, raw record and reason, with position."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "delivered_at", "target", "record_no", "raw", "reason"
    )
