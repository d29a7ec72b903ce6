"""Tables that keep their state after every run.

A run log holds what each run wrote, by month of the run, and is only ever added
to.  From it, the table can be read as any run left it:

* a keyed table is the last row of each key up to that run;
* a Type 2 history is the versions opened up to that run, each valid until the next of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.scalars import ntz
from tillroll.sources.tables import Lake

RUN_AT = "run_at"
RUN_MONTH = "run_month"


def write_run_log(lake: Lake, layer: str, name: str, changes: DataFrame) -> DataFrame:
    """Write ``changes``, each stamped with its run in ``run_at``, and read them back.

    Rows of one month are brought together, so that small runs don't make a file
    for every task, while a first full load is still written by several.
    """
    months = changes.withColumn(RUN_MONTH, F.date_format(RUN_AT, "yyyy-MM"))
    lake.write(layer, name, months.hint("rebalance", RUN_MONTH), partition_by=[RUN_MONTH])
    return lake.spark.read.schema(months.schema).parquet(lake.current_path(layer, name))


def _until(log: DataFrame, run: str | None, run_at: str = RUN_AT) -> DataFrame:
    """The rows of all runs up to ``run``; of a run log, later months are not read."""
    if run is not None:
        log = log.where(F.col(run_at) <= ntz(run))
        if RUN_MONTH in log.columns:
            log = log.where(F.col(RUN_MONTH) <= F.date_format(ntz(run), "yyyy-MM"))
    return log.drop(RUN_MONTH)


def rows_as_of(log: DataFrame, key: str, run: str | None = None) -> DataFrame:
    """A keyed table as ``run`` left it (by default the last one)."""
    latest = Window.partitionBy(key).orderBy(F.col(RUN_AT).desc())
    return _until(log, run).withColumn("_rn", F.row_number().over(latest)).where("_rn = 1").drop("_rn")


def versions_as_of(log: DataFrame, key: str, run: str | None = None, run_at: str = RUN_AT) -> DataFrame:
    """A Type 2 history as ``run`` left it: versions that later runs closed are open again.

    ``run_at`` names the column with the run that opened a version; where every
    version is valid from its run on, that is ``valid_from``.
    """
    following = Window.partitionBy(key).orderBy("valid_from")
    versions = _until(log, run, run_at)
    return versions if run is None else versions.withColumn("valid_to", F.lead("valid_from").over(following))
