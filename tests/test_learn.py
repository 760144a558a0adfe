"""Learned jobs: the type classifier beats the majority class on held-out rows."""

import datetime as dt

from pyspark.sql import functions as F

from vaultforge.context import RunContext
from vaultforge.plans import learn_jobs
from vaultforge.sources.staging import Staging, read_table


def test_message_types_beat_majority(spark, odd):
    pred = learn_jobs.message_type_infer_job(spark, odd)
    d = read_table(spark, odd, "dialogs").where(F.col("message_id").isNotNull() & F.col("message_type").isNotNull())
    held = d.where(F.col("message_id") % 5 == 0)
    top = d.where(F.col("message_id") % 5 != 0).groupBy("message_type").count().orderBy(F.desc("count")).first()[0]
    acc = held.join(pred, "message_id").agg(F.avg((F.col("predicted_type") == F.col("message_type")).cast("double"))).first()[0]
    base = held.agg(F.avg((F.col("message_type") == top).cast("double"))).first()[0]
    assert acc >= base + 0.05
    assert pred.count() == pred.select("message_id").distinct().count()
    assert pred.where(~F.col("predicted_type").isin(*learn_jobs.MESSAGE_TYPES)).count() == 0


def test_propensity_is_a_probability(spark, odd):
    wp = learn_jobs.writer_propensity_job(spark, odd)
    r = wp.agg(F.min("propensity"), F.max("propensity"), F.count_distinct("split")).first()
    assert 0.0 <= r[0] <= r[1] <= 1.0 and r[2] == 2


def test_propensity_ranks_later_joins_better_than_one_rate_for_all(spark, data_root):
    clock = RunContext(as_of=dt.datetime(2021, 6, 1))  # so that the outcomes of later joins are in the data
    rows = learn_jobs.writer_propensity(Staging.read(spark, f"{data_root}/sf0.1"), clock)
    later = rows.where((F.col("split") == "current") & (F.col("joined_at") < "2021-12-01")).select("propensity", "wrote").toPandas()
    rank, wrote = later["propensity"].rank(), later["wrote"]
    writers, others = wrote.sum(), (~wrote).sum()
    assert writers > 50
    # The chance that a writer's score is above another's; one rate for all gives 0.5.
    assert (rank[wrote].sum() - writers * (writers + 1) / 2) / (writers * others) > 0.7


def test_propensity_counts_only_what_a_join_knew(spark):
    day = lambda n: dt.datetime(2022, 1, n, 12)
    log = [(1, 7, None, "add", day(5)), (2, 7, 8, "add", day(9)), (1, 8, None, "add", day(3)), (1, 9, None, "add", None)]
    mail = [(1, day(4), 7, 1), (2, day(6), 7, None), (3, day(10), 7, 2), (4, day(2), 8, 1), (5, day(4), 9, 1)]
    staging = Staging(
        users=spark.createDataFrame([(7, 30), (8, None), (9, 20)], "id long, age int"),
        groups=spark.createDataFrame([(1,), (2,)], "id long"),
        dialogs=spark.createDataFrame(mail, "message_id long, message_ts timestamp_ntz, message_from long, message_group long"),
        group_log=spark.createDataFrame(log, "group_id long, user_id long, user_id_from long, event string, event_datetime timestamp_ntz"),
    )
    got = {(r.group_id, r.user_id): (r.f_invited, r.f_groups, r.f_group_size, r.f_sent, r.wrote) for r in learn_jobs.propensity_features(staging).collect()}
    assert got == {(1, 7): (0, 0, 1, 1, 0), (2, 7): (1, 1, 0, 2, 1), (1, 8): (0, 0, 0, 1, 0), (1, 9): (0, 0, 0, 0, 0)}


def test_propensity_reads_stored_features_and_needs_no_past(spark, odd):
    staging = Staging.read(spark, odd)
    rows = learn_jobs.writer_propensity(staging)
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
    nothing_past = learn_jobs.writer_propensity(staging, RunContext(as_of=dt.datetime(1990, 1, 1)))
    assert nothing_past.count() == rows.count() and nothing_past.where("propensity IS NOT NULL OR split = 'past'").isEmpty()
