import pytest
from pyspark.sql import functions as F

from vaultforge.llm import rule_quality, toxicity
from vaultforge.llm.labelled import learning_texts
from vaultforge.llm.toxicity import Lexicon, fold

OPERATORS = {"quality": rule_quality.documents_quality, "toxic": toxicity.documents_toxicity}


def shares_right(scores, label):
    """For each value of ``label`` how many rows there are, and the share predicted right."""
    right = F.avg((F.col("predicted") == F.col(label)).cast("int"))
    return {r[0]: (r[1], r[2]) for r in scores.groupBy(label).agg(F.count("*"), right).collect()}


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_held_out_documents_are_told_apart(spark, data_root, label):
    folder = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    scores = OPERATORS[label](spark, folder)
    assert scores.count() == docs.count()
    held = shares_right(scores.join(labels.select("doc_id", label), "doc_id").where("held_out"), label)
    assert held[0][1] > 0.95
    if label == "quality":
        assert held[1][1] > 0.95
        return
    # Some toxic texts have no word that tells them apart.  How many a lexicon finds at best is
    # measured on the texts it may learn from; the held-out ones may miss that by chance alone.
    texts = learning_texts(docs, labels, "toxic").withColumn("turn", F.pmod(F.xxhash64("text"), F.lit(3)))
    found, total = 0.0, 0
    for turn in range(3):
        lexicon = toxicity.learn_lexicon(texts.where(F.col("turn") != turn).select("text", "label"))
        judged = texts.where(F.col("turn") == turn).withColumn("predicted", (toxicity.toxicity_score(lexicon) >= toxicity.THRESHOLD).cast("int"))
        n, right = shares_right(judged, "label")[1]
        found, total = found + n * right, total + n
    expected = found / total
    chance = (expected * (1 - expected) * (1 / total + 1 / held[1][0])) ** 0.5
    assert expected > 0.9 and held[1][1] > expected - 2 * chance


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_odd_and_empty_tables(spark, documents, folder_of, label):
    labels = spark.createDataFrame([(1, 1, 1), (2, None, None), (3, 0, 0)], "doc_id long, quality int, toxic int")
    rows = [(1, "a b"), (2, None), (3, ""), (None, "x" * 50_000), (4, " \n"), (4, " \n")]
    docs = documents(rows).withColumn("score", F.lit("clash")).withColumn("length", F.lit(1))
    got = OPERATORS[label](spark, folder_of(documents=docs, labels=labels)).collect()
    assert len(got) == 6 and all(0 <= r.score <= 1 for r in got)
    keep = {"quality": rule_quality.good_documents, "toxic": toxicity.civil_documents}[label]
    assert keep(docs.limit(0), labels.limit(0)).collect() == []
    assert keep(docs, labels.limit(0)).columns == docs.columns


def test_accents_and_invisible_signs_do_not_hide_a_word():
    lexicon = Lexicon({"idiot": 2.0, fold("blöd")[1:]: 1.0})
    automaton = lexicon.automaton()
    # Made-up disguises: an accent, a combining mark, a zero-width space, a soft hyphen.
    for text in ("\u00efdiot", "i\u0308diot", "id\u0336iot", "id\u200biot", "idi\u00adot"):
        assert lexicon.matches(automaton, fold(text)) == [("idiot", 2.0)]
    assert lexicon.matches(automaton, fold("blo\u0308d blod")) == [(fold("blöd")[1:], 1.0)]


def test_folding_undoes_disguises():
    assert fold("1D10T, ІDІОТ ịdiȯt") == fold("idiot  idiot idiot")


def test_exception_phrases_do_not_count():
    lexicon = Lexicon({fold("trash")[1:]: 2.0})
    automaton = lexicon.automaton()
    assert lexicon.density(automaton, fold("the trash can is full")) == 0
    assert lexicon.density(automaton, fold("you trash can go")) == 0
    assert lexicon.density(automaton, fold("what tr4sh")) > lexicon.density(automaton, fold("what trash " + "word " * 100)) > 0


def test_rules_are_read_from_every_path():
    text = "Tree 0 (weight 1.0):\n    If (feature 0 <= 1.5)\n     If (feature 1 <= 2.0E-4)\n      Predict: 0.0\n     Else (feature 1 > 2.0E-4)\n      Predict: 1.0\n    Else (feature 0 > 1.5)\n     Predict: 1.0\n"
    low = ("a", "<=", 1.5)
    assert rule_quality.rules_of(text, ["a", "b"]) == [(low,), (low, ("b", "<=", 2e-4)), (low, ("b", ">", 2e-4)), (("a", ">", 1.5),)]


def test_one_stem_stands_for_its_inflections(spark):
    # Made-up words: "grunkle" insults in all its forms, and a single one in a long text does not make it toxic.
    rude = [(f"w{i} so grunkle{'abcdefgh'[i % 8]}n w{i + 1} grunkle{'stuv'[i % 4]} w{i + 2}", 1) for i in range(60)]
    calm = [(f"w{i} so w{i + 1} calm " + "word " * 300 + ("grunklean" if i < 6 else ""), 0) for i in range(60)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rude + calm, "text string, label int"))
    assert list(lexicon.weights) == ["grunkie"]  # l folds to i
    automaton = lexicon.automaton()
    high, low = (float(lexicon.score(lexicon.density(automaton, fold(text)))) for text in (rude[0][0], calm[0][0]))
    assert high > 0.9 and low < 0.5 and toxicity.apart(["ab", "abc", "a", "b"]) == ["ab", "b"]
