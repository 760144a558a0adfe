"""The whole corpus pipeline on small tables."""

import random

import corpus_pipeline
from vaultforge.context import run_dir

R = random.Random(2)
VOCABULARY = [f"{a}{b}{c}" for a in ("mar", "tol", "ven", "sil", "por") for b in ("a", "e", "i", "o") for c in ("den", "ra", "lis", "mont")]


def prose(n):
    """Made-up sentences."""
    return " ".join(" ".join(R.choice(VOCABULARY) for _ in range(9)).capitalize() + "." for _ in range(n))


def tables(spark, documents, folder_of):
    clean = {i: prose(12) for i in range(120)}
    toxic = {i: prose(3) + " " + " ".join(f"you {R.choice(VOCABULARY)} grunklewort" for _ in range(9)) for i in range(200, 260)}
    junk = {i: "$$$ ### ||| " * 30 for i in range(300, 360)}
    copies = {400: clean[1], 401: clean[1], 402: clean[2] + " Maraden."}
    rows = [*{**clean, **toxic, **junk, **copies}.items(), (500, None), (501, ""), (None, clean[3])]
    labels = [(i, int(i < 300), int(200 <= i < 300)) for i in {**clean, **toxic, **junk}]
    return folder_of(documents=documents(rows), labels=spark.createDataFrame(labels, "doc_id long, quality int, toxic int")), set(clean)


def test_every_stage_removes_what_it_should(spark, documents, folder_of):
    folder, clean = tables(spark, documents, folder_of)
    path, docs, left = run_dir(spark, "stages"), spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert name == "packing" or docs.columns == columns
    good, civil, single, packed = left
    assert clean | {400, 401, 402} <= good and not good & set(range(300, 360))
    assert clean <= civil and not civil & set(range(200, 260))
    assert clean <= single and not single & {400, 401, 402}
    assert packed == single


def test_empty_tables(spark, documents, folder_of):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert corpus_pipeline.run(spark, folder_of(documents=documents([]), labels=labels)).collect() == []
