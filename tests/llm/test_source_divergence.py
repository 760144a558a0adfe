from pathlib import Path

import oracle
import pytest
from pyspark.sql import functions as F

from vaultforge.llm import jobs, source_divergence

SQL = (Path(source_divergence.__file__).parent / "sql" / "source_divergence.sql").read_text()


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_equals_reference_sql(spark, data_root, size):
    folder = f"{data_root}/{size}"
    oracle.assert_same(jobs.source_divergence_job(spark, folder), folder, SQL)


def test_odd_rows(spark, documents, folder_of):
    # Made-up texts: NULLs, upper case beyond A-Z, an empty text, and a language without any common word.
    texts = [(i, ["ABC Éa", "abc éa x1y", "", None, "b" * 50_000, "abc\x00abc"][i % 6]) for i in range(90)]
    source = F.when(F.col("doc_id") % 7 == 0, None).otherwise((F.col("doc_id") % 5).cast("string"))
    lang = F.when(F.col("doc_id") % 4 == 0, None).when(F.col("doc_id") > 85, "rare").otherwise("en")
    docs = documents(texts).withColumn("source", source).withColumn("lang", lang).withColumn("term", F.lit("clash"))
    folder = folder_of(documents=docs.unionByName(docs.limit(9)))
    got = jobs.source_divergence_job(spark, folder)
    oracle.assert_same(got, folder, SQL)
    assert got.where("lang = 'rare' AND value = 0 AND part = 'pair'").count() > 0


def test_empty_table(spark, documents, folder_of):
    assert jobs.source_divergence_job(spark, folder_of(documents=documents([]))).collect() == []
