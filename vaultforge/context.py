"""Run context: the clock and audit stamps that every job shares."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class RunContext:
    """Audit stamps and clock of one run.

    ``load_dt`` and ``load_src`` are written on every vault row; ``as_of`` is
    the clock that relative windows (last three years, last four months,
    age tiers) are measured from.  Both default to the time of the run.  Passing them in, instead of calling
    ``now()`` inside the plan, keeps reruns deterministic and lets Catalyst
    fold the literals.
    """

    load_dt: dt.datetime = field(default_factory=dt.datetime.now)
    load_src: str = "s3"
    as_of: dt.datetime = field(default_factory=dt.datetime.now)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])


#: The day that the stored staging tables were taken; jobs over them measure from it unless told otherwise.
SNAPSHOT = dt.datetime(2022, 3, 1)
DEFAULT_CONTEXT = RunContext(load_dt=SNAPSHOT, as_of=SNAPSHOT)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job outputs and lineage cuts.

    It is the session's ``spark.checkpoint.dir``.  A local session without
    one gets a fresh folder under the system temporary directory; a cluster
    session without one is an error, because a machine-local folder is not
    visible to the executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        import tempfile

        base = tempfile.mkdtemp(prefix="vaultforge-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder, unique to this call, for the tables one job writes."""
    return f"{shared_dir(spark)}/vaultforge/{name}-{uuid.uuid4().hex[:12]}"
