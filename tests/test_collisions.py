"""Hash collisions are counted per business key, and the keys' texts are not shuffled."""

from pyspark.sql import functions as F

from vaultforge.plans import vault_jobs
from vaultforge.sources.staging import Staging


def test_collisions_count_business_keys_by_hash_alone(spark, monkeypatch):
    monkeypatch.setattr(vault_jobs, "hash_key", lambda *keys: F.lit(7).cast("long"))  # every key collides
    staging = Staging(
        users=spark.createDataFrame([(1,), (2,), (2,), (None,)], "id long"),
        groups=spark.createDataFrame([(1, 1), (1, 1)], "id long, admin_id long"),
        dialogs=spark.createDataFrame([(1, 1, 5), (2, 1, None), (2, 1, 5)], "message_id long, message_from long, message_group long"),
        group_log=spark.createDataFrame([(1, 1), (2, 1), (3, 1), (3, 1), (4, None)], "user_id long, group_id long"),
    )
    found = vault_jobs.hash_key_collisions(staging)
    assert {r.table_name: r.n_keys for r in found.collect()} == {"h_users": 2, "h_dialogs": 2, "l_user_message": 2, "l_groups_dialogs": 2, "l_user_group_activity": 3}
    assert "concat_ws" not in found._jdf.queryExecution().optimizedPlan().toString()
