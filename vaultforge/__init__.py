"""Data Vault warehouse jobs on Spark.

The package loads delimited deliveries into typed staging tables, derives
hash-keyed hubs, links and satellites from them, keeps the tables current
(incremental loads, upserts, partition repair, compaction), checks data
quality and computes marts over the vault.  Every job is a chain of
DataFrame operations, so Catalyst plans it and the cluster runs it.
"""

from vaultforge.context import RunContext, DEFAULT_CONTEXT

__all__ = ["RunContext", "DEFAULT_CONTEXT"]
