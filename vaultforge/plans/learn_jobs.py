"""Learned fills and scores over the warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultforge.context import DEFAULT_CONTEXT, RunContext, run_dir
from vaultforge.operators.learn import fit_propensity, fit_type_classifier, predict_types
from vaultforge.operators.quality import union_all
from vaultforge.plans.marts import known_events
from vaultforge.sources.staging import Staging

MESSAGE_TYPES = ("text", "photo", "voice", "sticker", "link")
# Messages whose id is a multiple of this are held out of training for evaluation.
HOLDOUT_MODULUS = 5


def message_type_infer(st: Staging) -> DataFrame:
    """Predict every message's type from its text, trained on typed messages.

    A decision tree over text shape (length, words, URL, digits) is trained
    on typed messages outside the hold-out; every distinct message id gets
    one prediction from one of its texts (the smallest, NULL allowed).  Without
    typed messages to learn from, all predictions are NULL.
    """
    d = st.dialogs.where(F.col("message_id").isNotNull())
    typed = d.where(F.col("message_type").isin(*MESSAGE_TYPES))
    train = typed.where(F.col("message_id") % HOLDOUT_MODULUS != 0)
    per_id = d.groupBy("message_id").agg(F.min("message").alias("message"))
    if train.isEmpty():
        return per_id.select("message_id", F.lit(None).cast("string").alias("predicted_type"))
    model, _ = fit_type_classifier(train, "message", "message_type")
    scored = predict_types(model, per_id, "message", ["message_id"])
    return scored.select("message_id", F.col("predicted").alias("predicted_type"))


def message_type_infer_job(spark: SparkSession, folder: str) -> DataFrame:
    return message_type_infer(Staging.read(spark, folder))


# Joins older than this many days before the clock are history to learn from.
PROPENSITY_HORIZON_DAYS = 90


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and read back by everything that follows."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def counts_before(key: str, **rows: DataFrame) -> DataFrame:
    """Per ``key`` and ``day``, how many rows of each frame the key has on earlier days.

    Rows are summed by day first, so a busy key's window holds days, not rows.
    """
    tagged = [df.select(key, "day", *(F.lit(int(name == other)).alias(other) for other in rows)) for name, df in rows.items()]
    both = union_all(tagged).where(F.col(key).isNotNull() & F.col("day").isNotNull())
    days = both.groupBy(key, "day").agg(*(F.sum(name).alias(name) for name in rows))
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.select(key, "day", *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).cast("double").alias(name) for name in rows))


def propensity_features(st: Staging, horizon_days: int = PROPENSITY_HORIZON_DAYS) -> DataFrame:
    """One row per (group, joined user) with features and whether the user wrote there within ``horizon_days`` of joining.

    Features hold only what was known on the day of the join: groups the
    user had joined and messages the user had sent before it, whether
    someone invited the user, the group's joiners before it and the user's
    age.  ``joined_at`` is the first add; a join without a time counts as
    not followed by a message.
    """
    adds = known_events(st, ("add",))
    add = F.struct("event_datetime", F.col("user_id_from").isNotNull().alias("invited"))
    joins = stored(
        adds.groupBy("group_id", "user_id").agg(F.min(F.when(F.col("event_datetime").isNotNull(), add)).alias("first"))
        .select("group_id", "user_id", F.col("first.event_datetime").alias("joined_at"), F.coalesce("first.invited", F.lit(False)).cast("double").alias("f_invited"))
        .withColumn("day", F.to_date("joined_at")),
        "joins",
    )
    sent = st.dialogs.where(F.col("message_id").isNotNull()).select(
        F.col("message_from").alias("user_id"), F.col("message_group").alias("group_id"), "message_ts", F.to_date("message_ts").alias("day")
    )
    soon = (F.col("message_ts") > F.col("joined_at")) & (F.col("message_ts") <= F.col("joined_at") + F.expr(f"INTERVAL {horizon_days} DAYS"))
    writers = sent.join(joins.select("user_id", "group_id", "joined_at"), ["user_id", "group_id"]).where(soon).select("user_id", "group_id", F.lit(1.0).alias("wrote")).distinct()
    ages = st.users.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("user_id")).agg(F.max("age").alias("age"))
    f = (
        joins.join(counts_before("user_id", f_groups=joins, f_sent=sent), ["user_id", "day"], "left")
        .join(counts_before("group_id", f_group_size=joins), ["group_id", "day"], "left")
        .join(writers, ["user_id", "group_id"], "left").join(ages, "user_id", "left")
    )
    return f.select(
        "group_id", "user_id", "joined_at", "f_invited",
        *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("f_groups", "f_group_size", "f_sent")),
        F.coalesce(F.col("age").cast("double"), F.lit(-1.0)).alias("f_age"),
        F.coalesce("wrote", F.lit(0.0)).alias("wrote"),
    )


FEATURES = ["f_invited", "f_groups", "f_group_size", "f_sent", "f_age"]


def writer_propensity(st: Staging, ctx: RunContext = DEFAULT_CONTEXT, horizon_days: int = PROPENSITY_HORIZON_DAYS) -> DataFrame:
    """Probability that a joined user soon writes in the group, learned from past joins.

    Joins before ``as_of - horizon_days``, whose outcome is known by
    ``as_of``, train a logistic regression;
    every join, past and current, is scored.  ``split`` says which side of
    the horizon a row is on and ``wrote`` what actually happened.  Without past
    joins to learn from, all probabilities are NULL.  The features are stored
    first, because training reads them again and again.
    """
    cutoff = ctx.as_of - dt.timedelta(days=horizon_days)
    rows = stored(propensity_features(st, horizon_days), "propensity_features")
    is_past = F.col("joined_at") < F.lit(cutoff).cast("timestamp_ntz")
    past = rows.where(is_past)
    if past.isEmpty():
        scored, propensity = rows, F.lit(None).cast("double")
    else:
        scored, propensity = fit_propensity(past, FEATURES, "wrote").transform(rows), F.get(vector_to_array("probability"), 1)
    return scored.select(
        "group_id", "user_id",
        F.col("joined_at").cast("timestamp_ntz").alias("joined_at"),
        F.when(is_past, F.lit("past")).otherwise(F.lit("current")).alias("split"),
        propensity.alias("propensity"),
        (F.col("wrote") > 0).alias("wrote"),
    )


def writer_propensity_job(spark: SparkSession, folder: str) -> DataFrame:
    return writer_propensity(Staging.read(spark, folder))
