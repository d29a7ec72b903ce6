"""Layered lake storage on plain Parquet, with replace-after-success writes.

Parquet has no MERGE and Spark refuses to overwrite a table that the
writing plan still reads.  Every write therefore lands in a fresh version
directory ``<root>/<layer>/<table>/v=<n>`` and becomes current only once the
job has committed (the committer's ``_SUCCESS`` marker).  A failed write
leaves the previous version current; a read always sees a complete version.
Reading a written version back also cuts the lineage of long job chains.

Paths go through the Hadoop FileSystem API of the session, so the same code
runs on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAYERS = ("bronze", "silver_t", "silver_b", "gold", "quarantine")
# Under this name, a column's metadata holds the query by which a table is read.
READ_AS = "read_as"


def shared_scratch(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session.

    Raises when the session names none: a machine-local folder would not be
    visible to every executor.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for lake and checkpoint data")
    return d.rstrip("/")


def new_lake_root(spark: SparkSession, label: str = "lake") -> str:
    """A fresh, unique lake root under the shared checkpoint folder."""
    return f"{shared_scratch(spark)}/tillroll-{label}-{uuid.uuid4().hex[:12]}"


class Lake:
    """Named tables in layers under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._own: set[str] = set()

    # -- paths -----------------------------------------------------------------
    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _fs(self, path: str):
        p = self._Path(path)
        return p, p.getFileSystem(self._conf)

    def _versions(self, layer: str, name: str) -> list[int]:
        p, fs = self._fs(self.table_dir(layer, name))
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            n = st.getPath().getName()
            if st.isDirectory() and n.startswith("v="):
                if fs.exists(self._Path(st.getPath(), "_SUCCESS")):
                    out.append(int(n[2:]))
        return sorted(out)

    def _all_versions(self, layer: str, name: str) -> list[int]:
        p, fs = self._fs(self.table_dir(layer, name))
        if not fs.exists(p):
            return []
        return sorted(
            int(st.getPath().getName()[2:])
            for st in fs.listStatus(p)
            if st.isDirectory() and st.getPath().getName().startswith("v=")
        )

    def current_path(self, layer: str, name: str) -> str | None:
        v = self._versions(layer, name)
        return f"{self.table_dir(layer, name)}/v={v[-1]:06d}" if v else None

    # -- reads and writes --------------------------------------------------------
    def exists(self, layer: str, name: str) -> bool:
        return self.current_path(layer, name) is not None

    def read(self, layer: str, name: str) -> DataFrame | None:
        """The current version of a table, or None when it was never written."""
        p = self.current_path(layer, name)
        return None if p is None else self._open(p)

    def _open(self, path: str) -> DataFrame:
        stored = self.spark.read.parquet(path)
        query = next((f.metadata[READ_AS] for f in stored.schema if READ_AS in f.metadata), None)
        return stored if query is None else self.spark.sql(query, stored=stored)

    def write(self, layer: str, name: str, df: DataFrame, partition_by: list[str] | None = None,
              read_as: str | None = None) -> DataFrame:
        """Write ``df`` as the table's next version and return it read back.

        The new version becomes visible only after the write committed, so a
        plan that reads the current version can safely produce the next one.

        ``read_as`` is for tables stored in a shorter form: a query over
        ``{stored}`` that gives their rows.  It is kept with the last column of
        ``df``, which must not be among the query's own.
        """
        existing = self._all_versions(layer, name)
        nxt = (existing[-1] + 1) if existing else 1
        path = f"{self.table_dir(layer, name)}/v={nxt:06d}"
        self._own.add(path)
        if read_as:
            df = df.withMetadata(df.columns[-1], {READ_AS: read_as})
        w = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        return self._open(path)

    def remove_older(self, layer: str, name: str) -> list[str]:
        """Remove the table's earlier versions from storage, as far as this object wrote them itself.

        Returns the paths of the others: only who manages the storage may remove what earlier jobs wrote.
        """
        left = []
        for v in self._all_versions(layer, name):
            path = f"{self.table_dir(layer, name)}/v={v:06d}"
            if path == self.current_path(layer, name):
                continue
            if path in self._own:
                p, fs = self._fs(path)
                fs.delete(p, True)
            else:
                left.append(path)
        return left

    def write_parts(self, layer: str, name: str, df: DataFrame, by: str, parts: list[str]) -> None:
        """Replace some parts of a table, one for each value of the text column ``by``, and leave the others where they are.

        The new version holds only ``parts``; those without rows become empty folders.
        """
        self.write(layer, name, df.where(F.col(by).isin(parts)).hint("rebalance", by), partition_by=[by])
        for part in parts:
            p, fs = self._fs(f"{self.current_path(layer, name)}/{by}={part}")
            fs.mkdirs(p)

    def read_parts(self, layer: str, name: str, schema: StructType, by: str, parts: list[str] | None = None) -> DataFrame:
        """The table as its parts stand now, each from the latest version that has it; only ``parts`` if given."""
        newest = {}
        for v in self._versions(layer, name):
            p, fs = self._fs(f"{self.table_dir(layer, name)}/v={v:06d}")
            for status in fs.listStatus(p):
                folder = status.getPath()
                if folder.getName().startswith(f"{by}="):
                    newest[folder.getName()[len(by) + 1:]] = folder.toString()
        paths = [path for part, path in sorted(newest.items()) if parts is None or part in parts]
        reader = self.spark.read.schema(schema)
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write_many(self, items: dict[tuple[str, str], DataFrame], parallelism: int = 6,
                   read_as: dict[tuple[str, str], str] | None = None) -> dict[tuple[str, str], DataFrame]:
        """Write independent tables concurrently, one Spark job per table.

        Small tables leave most of a cluster idle when written one after
        another; submitting them together lets the scheduler share the cores.
        Each table still gets its own replace-after-success version.
        ``read_as`` holds the queries of tables stored in a shorter form, as in :meth:`write`.
        """
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(items)))) as pool:
            futures = {k: pool.submit(self.write, k[0], k[1], df, read_as=(read_as or {}).get(k)) for k, df in items.items()}
            return {k: f.result() for k, f in futures.items()}

    def version_count(self, layer: str, name: str) -> int:
        return len(self._versions(layer, name))

    def tables(self, layer: str) -> list[str]:
        p, fs = self._fs(f"{self.root}/{layer}")
        if not fs.exists(p):
            return []
        return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())

    def register_views(self, layers: tuple[str, ...] = LAYERS, prefix_layer: bool = False) -> list[str]:
        """Expose every current table as a temporary view, for ad-hoc SQL.

        Views are named after the table, or ``<layer>_<table>`` when
        ``prefix_layer`` is set.
        """
        names = []
        for layer in layers:
            for t in self.tables(layer):
                df = self.read(layer, t)
                if df is None:
                    continue
                view = f"{layer}_{t}" if prefix_layer else t
                df.createOrReplaceTempView(view)
                names.append(view)
        return names
