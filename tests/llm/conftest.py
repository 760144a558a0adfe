import pytest
from pyspark.sql import SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark: SparkSession):
    """Makes a documents table from (doc_id, text) pairs."""
    return lambda rows: spark.createDataFrame([(i, t, "en", "made", len(t or "")) for i, t in rows], DOCUMENTS)


@pytest.fixture
def folder_of(tmp_path):
    """Writes tables to a fresh folder, as the jobs read them."""

    def write(**tables):
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write
