"""Models trained with Spark ML on warehouse rows."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

URL_PATTERN = r"https?://"


def text_features(text: Column) -> dict[str, Column]:
    """Shape features of a message text: length, words, URL, digits, letters."""
    t = F.coalesce(text, F.lit(""))
    return {
        "f_chars": F.char_length(t).cast("double"),
        "f_words": F.size(F.filter(F.split(t, r"\s+"), lambda w: w != "")).cast("double"),
        "f_url": t.rlike(URL_PATTERN).cast("double"),
        "f_digits": F.char_length(F.regexp_replace(t, r"[^0-9]", "")).cast("double"),
        "f_empty": (F.char_length(t) == 0).cast("double"),
        "f_null": text.isNull().cast("double"),
    }


def fit_type_classifier(train: DataFrame, text: str, label: str, max_depth: int = 6):
    """A decision tree from text shape to a categorical label, as a Spark ML pipeline."""
    feats = text_features(F.col(text))
    prepared = train.select(*[c.alias(n) for n, c in feats.items()], F.col(label))
    indexer = StringIndexer(inputCol=label, outputCol="_label").fit(prepared)
    assembler = VectorAssembler(inputCols=list(feats), outputCol="_features")
    tree = DecisionTreeClassifier(labelCol="_label", featuresCol="_features", maxDepth=max_depth, seed=7)
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    model = Pipeline(stages=[indexer, assembler, tree, back]).fit(prepared)
    return model, list(feats)


def predict_types(model, rows: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """Apply a fitted type classifier; the label indexer is skipped at scoring time."""
    feats = text_features(F.col(text))
    prepared = rows.select(*keep, *[c.alias(n) for n, c in feats.items()])
    out = prepared
    for stage in model.stages[1:]:
        out = stage.transform(out)
    return out


def fit_propensity(train: DataFrame, features: list[str], label: str):
    """Logistic regression of a 0/1 label on numeric features."""
    assembler = VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="keep")
    lr = LogisticRegression(labelCol=label, featuresCol="_features", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, lr]).fit(train)
