"""Score toxicity with a weighted lexicon, matched in one pass by an Aho-Corasick automaton.

Texts are folded first: case, look-alike letters, rare accents and digits that
stand for letters.  An entry matches at the start of a word, so inflected
forms count, and a longer entry goes before a shorter one.  Weights are summed and divided by the text's length; a match
inside an exception phrase does not count.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultforge.context import run_dir
from vaultforge.llm.labelled import held_out, learning_texts

#: Letters and signs that pass for Latin letters; i, l and 1 pass for each other and fold to i.
LOOKALIKES = dict(zip("аеорсухіјѕԁһкмтвнαεορτυνικ013457l@$", "aeopcyxijsdhkmtbhaeoptuvikoieastias", strict=True))
#: Phrases in which a word that can insult does not.
EXCEPTIONS = ("clown fish", "trash can", "trash bin", "pathetic fallacy", "idiot proof", "sore loser rule")
STEM = (4, 10)
#: Words that may be added to every text's length, so that one match in a short text weighs less than several.
EXTRA_WORDS = (5, 10, 20, 50, 100, 200, 500)
#: Share of an entry's texts that have label 1, as the test against chance assumes, and the least such texts.
PURITY = 0.8
LEAST_TEXTS = 3
THRESHOLD = 0.7


class Folds(dict):
    """Character table for ``str.translate``, filled as characters are met."""

    def __missing__(self, code: int) -> str:
        if unicodedata.category(chr(code)) in ("Mn", "Mc", "Me", "Cf"):  # marks on letters and invisible signs
            self[code] = ""
            return ""
        plain = unicodedata.normalize("NFKC", chr(code).lower())[0]
        if plain > "ÿ":
            plain = unicodedata.normalize("NFKD", plain)[0]
        plain = LOOKALIKES.get(plain, plain)
        self[code] = plain if plain.isalnum() else " "
        return self[code]


FOLDS = Folds()
#: Common accented letters without their accents.
BARE = {code: bare[0] for code in range(0xC0, 0x100) if len(bare := unicodedata.normalize("NFKD", chr(code).lower())) > 1}
BARE = {code: LOOKALIKES.get(letter, letter) for code, letter in BARE.items()}


def fold(text: str | None) -> str:
    """The text as plain lower-case words, with a space before each."""
    return " " + unicodedata.normalize("NFC", text or "").translate(FOLDS)


def density(weight, words, extra: int):
    return np.log1p(1000 * weight / (extra + words))


@dataclass(frozen=True)
class Lexicon:
    """Folded word starts with weights, and the line that turns weight per word into a score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    intercept: float = -4.0
    extra_words: int = 50

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(" " + entry, (entry, weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (fold(phrase)[1:], 0.0))
        found.make_automaton()
        return found

    def matches(self, automaton: ahocorasick.Automaton, folded: str) -> list[tuple[str, float]]:
        """Entries in the text as it is or without accents, the longest from each place."""
        bare = folded if folded.isascii() else folded.translate(BARE)
        forms = [folded] if bare == folded else [folded, bare]
        hits = [(end - len(entry), end, entry, weight) for form in forms for end, (entry, weight) in automaton.iter(form)] if len(automaton) else []
        hits = list({a: (a, *rest) for a, *rest in sorted(hits, key=lambda x: x[1])}.values())
        exempt = [(a, b) for a, b, _, weight in hits if not weight]
        return [(entry, weight) for a, b, entry, weight in hits if weight and not any(x <= a and b <= y for x, y in exempt)]

    def load(self, automaton: ahocorasick.Automaton, folded: str) -> tuple[float, int]:
        """The matched weight and the number of words."""
        return sum(w for _, w in self.matches(automaton, folded)), len(folded.split())

    def density(self, automaton: ahocorasick.Automaton, folded: str) -> float:
        """Log of the matched weight per thousand words, with ``extra_words`` added to the text's own."""
        return float(density(*self.load(automaton, folded), self.extra_words))

    def score(self, density: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * density, -50, 50)))


def logistic_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly regularised logistic fit, both labels weighing the same."""
    rows, line = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ line, -30, 30)))
        slope = rows.T @ (weight * (p - y)) + 1e-3 * line
        line = line - np.linalg.solve((rows * (weight * p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2), slope)
    return float(line[0]), float(line[1])


def fit_line(weight: np.ndarray, words: np.ndarray, label: np.ndarray) -> tuple[float, float, int]:
    """Slope, intercept and extra words of the score, from texts with a match.

    One text without a match joins them, since more cannot tell how many
    matches it takes.  The extra words are those that predict best in five
    turns of fitting four fifths of the texts and judging the rest.
    """
    order = np.lexsort((label, words, weight))
    weight, words, label = (np.append(x[order], 0) for x in (weight, words, label))
    fold = np.arange(len(label)) % 5

    def loss(extra: int) -> float:
        x, total = density(weight, words, extra), 0.0
        for k in range(5):
            slope, intercept = logistic_line(x[fold != k], label[fold != k])
            sign, at = np.where(label[fold == k] == 1, -1, 1), intercept + slope * x[fold == k]
            errors = np.logaddexp(0, sign * at)
            total += sum(errors[sign == s].sum() / max((label == (s < 0)).sum(), 1) for s in (-1, 1))  # both labels weigh the same
        return total

    extra = min(EXTRA_WORDS, key=loss)
    return *logistic_line(density(weight, words, extra), label), extra


def apart(stems: Iterable[str]) -> list[str]:
    """The stems that neither start nor continue an earlier one."""
    kept: list[str] = []
    for stem in stems:
        if not any(stem.startswith(k) or k.startswith(stem) for k in kept):
            kept.append(stem)
    return kept


def learn_lexicon(texts: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Find word starts that mark texts of label 1, from ``text, label``.

    A word counts once for each word it follows, so that copies of a text add
    nothing.  A stem is kept if its words stand in texts of label 1 far more
    often than chance would put them there; of stems that start alike, the one
    with the most evidence stands for all.  Weights are log ratios of an
    entry's matches per text between the labels.  Without both labels the
    lexicon is empty.
    """
    spark = texts.sparkSession
    path = run_dir(spark, "toxicity-texts")
    folded = F.pandas_udf(lambda column: column.map(fold), "string")
    texts.select(folded("text").alias("text"), "label").write.parquet(path)
    rows = spark.read.parquet(path)
    toxic, total = rows.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    if not 0 < toxic < total:
        return Lexicon({}, exceptions)
    split = F.split("text", " +")
    pairs = F.zip_with(split, F.slice(split, F.lit(2), F.greatest(F.size(split) - 1, F.lit(0))), lambda before, word: F.struct(before.alias("before"), word.alias("word")))
    words = rows.select("label", F.explode(pairs).alias("pair")).select("label", "pair.*").where(F.length("word") >= STEM[0]).distinct()
    counts = words.groupBy("word").agg(F.sum("label").alias("bad"), F.count("*").alias("all"))
    lengths = F.sequence(F.lit(STEM[0]), F.least(F.length("word"), F.lit(STEM[1])))
    stems = counts.select("bad", "all", F.explode(F.transform(lengths, lambda n: F.substring(F.col("word"), F.lit(1), n))).alias("stem"))
    rate = toxic / total
    gain, loss = math.log(max(PURITY / rate, 1.1)), math.log((1 - rate) / (1 - PURITY))
    enough = math.log(max(total, 100)) + 4
    evidence = gain * F.col("bad") - abs(loss) * (F.col("all") - F.col("bad"))
    found = stems.groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("all").alias("all")).where(evidence >= enough)
    best = found.orderBy(F.desc(evidence), F.desc(F.length("stem")), "stem").collect()
    candidates = Lexicon(dict.fromkeys(apart(r.stem for r in best), 1.0), exceptions)

    def match(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = candidates.automaton()
        for frame in frames:
            hits = [(entry, label, n) for text, label in zip(frame["text"], frame["label"], strict=True) for entry, n in Counter(e for e, _ in candidates.matches(automaton, text)).items()]
            yield pd.DataFrame(hits, columns=["entry", "label", "hits"])

    sums = F.sum("label").alias("texts"), F.sum(F.col("label") * F.col("hits")).alias("bad"), F.sum("hits").alias("all")
    met = rows.mapInPandas(match, "entry string, label long, hits long").groupBy("entry").agg(*sums).collect()
    odds = {r.entry: math.log((r.bad + 0.5) / (toxic + 1)) - math.log((r["all"] - r.bad + 0.5) / (total - toxic + 1)) for r in met if r.texts >= LEAST_TEXTS}
    lexicon = Lexicon({e: w for e, w in odds.items() if w > 0}, exceptions)

    def load(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for frame in frames:
            loads = [(*lexicon.load(automaton, text), label) for text, label in zip(frame["text"], frame["label"], strict=True)]
            yield pd.DataFrame([x for x in loads if x[0] > 0], columns=["weight", "words", "label"])

    learnt = rows.mapInPandas(load, "weight double, words long, label long").toPandas()
    slope, intercept, extra = fit_line(*(learnt[c].to_numpy() for c in ("weight", "words", "label")))
    return Lexicon(lexicon.weights, exceptions, slope, intercept, extra)


def densities(lexicon: Lexicon):
    """A column function for the weight density of texts."""

    def measure(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for column in columns:
            yield pd.Series([lexicon.density(automaton, fold(text)) for text in column], dtype=float)

    measure.__annotations__ = {"columns": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(measure, "double")


def toxicity_score(lexicon: Lexicon):
    """A column of scores from 0 to 1 for ``text``; NULL counts as empty."""
    return 1 / (1 + F.exp(-(F.lit(lexicon.intercept) + F.lit(lexicon.slope) * densities(lexicon)("text"))))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document."""
    lexicon = learn_lexicon(learning_texts(docs, labels, "toxic"))
    return docs.select("doc_id", held_out().alias("held_out"), toxicity_score(lexicon).alias("score")).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def civil_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose toxicity score stays below 0.7, with their columns."""
    lexicon = learn_lexicon(learning_texts(docs, labels, "toxic"))
    return docs.where(toxicity_score(lexicon) < THRESHOLD)


def documents_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, learnt from the labels table."""
    return toxicity_scores(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
