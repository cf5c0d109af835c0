"""Versioned layer store: Parquet layers under one root with an append-only commit log.

Each write lands in a fresh directory of its own
(``<root>/<layer>/version=<v>/attempt=<id>``) and only then is recorded in
the commit log (``<root>/_commits``).  Readers resolve a layer through the
log, so a write that was stopped half way is never seen, and a re-run of the
same version writes a new attempt instead of removing anything.  A refresh run
records a final ``published`` entry; the layers of the latest published run are
the current, mutually consistent set.

Tables that streams add to are plain partitioned Parquet tables, one partition
for each stream and batch, and have no entries in the log.

The root should be a shared folder (for example the session's checkpoint
directory or a warehouse path); nothing here uses machine-local storage.
Old versions are kept; retention is left to the operator of the store.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.StringType()),
])

PUBLISHED = "_published"
_NAME = re.compile(r"^[a-z0-9_]+$")


def new_version() -> str:
    """A sortable version name from the current UTC time."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


class LayerStore:
    """Stored tables of the workforce model, addressed by layer name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list | None = None

    @property
    def commit_log(self) -> str:
        return f"{self.root}/_commits"

    def version_path(self, layer: str, version: str) -> str:
        if not _NAME.match(layer):
            raise ValueError(f"layer names are lower-case letters, digits and _: {layer!r}")
        return f"{self.root}/{layer}/version={version}"

    def new_path(self, layer: str, version: str) -> str:
        """A fresh folder for one attempt to write ``version`` of ``layer``."""
        return f"{self.version_path(layer, version)}/attempt={uuid.uuid4().hex}"

    def record(self, layer: str, version: str, path: str) -> None:
        """Commit what an attempt wrote to ``path``."""
        now = _dt.datetime.now(_dt.timezone.utc).isoformat()
        row = [(layer, version, path, now)]
        (self.spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").json(self.commit_log))
        if self._log is not None:
            self._log.append(Row(layer=layer, version=version, path=path, committed_at=now))

    def write(self, df: DataFrame, layer: str, version: str | None = None) -> str:
        """Store ``df`` as a new version of ``layer`` (data and schema), then commit it."""
        version = version or new_version()
        # Every attempt writes a folder of its own; the log records which one
        # is committed, so an attempt stopped half way is never read or removed.
        path = self.new_path(layer, version)
        df.write.mode("errorifexists").parquet(path)
        self.record(layer, version, path)
        return version

    def publish(self, version: str) -> None:
        """Mark every layer written under ``version`` as the current consistent set."""
        self.record(PUBLISHED, version, "")

    def unfinished_run(self, tag: str) -> str | None:
        """The newest version whose name ends with ``tag``, unless it has been published."""
        runs = {r.version for r in self.commits(refresh=True) if r.version.endswith(tag)}
        newest = max(runs, default=None)
        return None if any(r.layer == PUBLISHED and r.version == newest for r in self.commits()) else newest

    def commits(self, refresh: bool = False) -> list:
        """The commit log, oldest first (a handful of metadata rows).

        Read once per store object and then kept up to date with this
        object's own commits; pass ``refresh`` to see other writers' commits.
        """
        if self._log is None or refresh:
            try:
                log = self.spark.read.schema(COMMIT_SCHEMA).json(self.commit_log)
                self._log = sorted(log.collect(), key=lambda r: (r.committed_at, r.version))
            except AnalysisException:
                self._log = []
        return self._log

    def is_committed(self, layer: str, version: str) -> bool:
        """True when ``version`` of ``layer`` is committed (re-reading the log once on a miss)."""
        def found() -> bool:
            return any(r.layer == layer and r.version == version for r in self.commits())
        return found() or (self.commits(refresh=True) is not None and found())

    def latest_version(self, layer: str) -> str | None:
        """Latest committed version of ``layer``, as the log stands now."""
        versions = [r.version for r in self.commits(refresh=True) if r.layer == layer]
        return versions[-1] if versions else None

    def published_version(self) -> str | None:
        return self.latest_version(PUBLISHED)

    def path(self, layer: str, version: str | None = None) -> str:
        """Folder of a committed version of a layer, by default the latest one."""
        if version is None:
            version = self.latest_version(layer)
            if version is None:
                raise LookupError(f"no committed version of layer {layer!r} in {self.root}")
        elif not self.is_committed(layer, version):
            raise LookupError(f"version {version!r} of layer {layer!r} is not committed")
        return [r.path for r in self.commits() if r.layer == layer and r.version == version][-1]

    def read(self, layer: str, version: str | None = None) -> DataFrame:
        """Read a committed version of a layer, by default the latest one."""
        return self.spark.read.parquet(self.path(layer, version))

    def write_batch(self, df: DataFrame, table: str, stream: str, batch: int) -> None:
        """Store a batch of a stream as a partition of ``table``; run again, it replaces itself and nothing else."""
        (df.withColumn("stream", F.lit(stream)).withColumn("batch", F.lit(batch)).write.partitionBy("stream", "batch")
         .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.batches_path(table)))

    def batches_path(self, table: str) -> str:
        return self.version_path(table, "batches")

    def read_batches(self, table: str) -> DataFrame:
        """All batches of all streams into ``table``, as one Parquet table."""
        return self.spark.read.parquet(self.batches_path(table)).drop("stream", "batch")

    def read_current(self, layer: str) -> DataFrame:
        """Read ``layer`` from the latest published run, never a half-finished one."""
        version = self.published_version()
        if version is None:
            raise LookupError(f"no published run in {self.root}")
        return self.read(layer, version)
