"""Shared plumbing for the packaged jobs: where the landing data is, where the
lake lives, and the run instant.

Every job takes the landing folder (holding ``cdc_<table>.parquet`` and
``reviews.parquet``) as an argument.  Jobs that persist tables write them to
a lake; when the caller gives none, a fresh lake is made under the session's
shared checkpoint folder.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.scalars import ntz
from tillroll.plans import retail
from tillroll.sources import landing
from tillroll.sources.tables import Lake, new_lake_root

# The daily run the packaged reports describe: 06:00, three hours after the
# 2026-06-30 03:00 extract landed.  Pass another instant to run any other day.
DEFAULT_RUN_TS = "2026-06-30 06:00:00"


class JobContext:
    """Landing folder, lake and run instant of one job."""

    def __init__(self, spark: SparkSession, landing_root: str, lake: Lake | None = None,
                 run_ts: str = DEFAULT_RUN_TS, label: str = "job"):
        self.spark = spark
        self.landing_root = landing_root
        self._lake = lake
        self.run_ts_text = run_ts
        self.label = label

    @property
    def run_ts(self) -> Column:
        return ntz(self.run_ts_text)

    @cached_property
    def lake(self) -> Lake:
        return self._lake or Lake(self.spark, new_lake_root(self.spark, self.label))

    # -- landing -----------------------------------------------------------------
    def landed(self, table: str) -> DataFrame:
        return landing.read_landed(self.spark, self.landing_root, table)

    def reviews(self) -> DataFrame:
        return landing.read_reviews(self.spark, self.landing_root)

    def state(self, table: str, instant=None, keep_extracted_at: bool = False) -> DataFrame:
        t = landing.BY_NAME[table]
        return landing.state_at(self.landed(table), t.key, instant, keep_extracted_at)

    # -- staging and wide table ----------------------------------------------------
    def staged(self, table: str, instant=None, run_ts: Column | None = None) -> DataFrame:
        """First-run staging of the table's source state at ``instant``."""
        return retail.STAGING[table].build(self.state(table, instant), run_ts if run_ts is not None else self.run_ts)

    @cached_property
    def staged_tables(self) -> dict[str, DataFrame]:
        """All staging tables, written to the lake once and read back."""
        written = self.lake.write_many({("silver_t", f"stg_{t.name}"): self.staged(t.name) for t in landing.SOURCE_TABLES})
        return {name: df for (_, name), df in written.items()}

    @cached_property
    def obt(self) -> DataFrame:
        """The wide table, written to the lake once and read back.

        Its lookups join tables that were read from files, so Spark shuffles
        both sides itself and can split the hot keys.
        """
        return self.lake.write("silver_b", "obt", retail.obt(self.staged_tables))


def one_row_per_table(rows: list[DataFrame]) -> DataFrame:
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
