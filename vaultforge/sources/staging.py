"""Staging tables of the social-network warehouse, read from a folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vaultforge import model


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Staging:
    """The staging frames the vault and the marts read."""

    users: DataFrame
    groups: DataFrame
    dialogs: DataFrame
    group_log: DataFrame
    members: DataFrame | None = None
    members_inc: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, folder: str, with_members: bool = False) -> "Staging":
        def t(n: str) -> DataFrame:
            return read_table(spark, folder, n)

        return cls(
            users=t(model.USERS),
            groups=t(model.GROUPS),
            dialogs=t(model.DIALOGS),
            group_log=t(model.GROUP_LOG),
            members=t(model.MEMBERS) if with_members else None,
            members_inc=t(model.MEMBERS_INC) if with_members else None,
        )

    def by_name(self) -> dict[str, DataFrame]:
        out = {
            model.USERS: self.users,
            model.GROUPS: self.groups,
            model.DIALOGS: self.dialogs,
            model.GROUP_LOG: self.group_log,
        }
        if self.members is not None:
            out[model.MEMBERS] = self.members
        if self.members_inc is not None:
            out[model.MEMBERS_INC] = self.members_inc
        return out
