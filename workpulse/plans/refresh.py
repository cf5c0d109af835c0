"""The end-to-end refresh: raw -> typed -> Gold -> summaries -> quality gate -> exports.

Each stage reads the stored output of the stage before it from the layer
store.  A run belongs to the delivered data files it started from and to its
expected totals.  A run that stopped before its end is continued when both are
still the same: stages already committed are skipped.  Anything else starts a
new run.  A run is published (made current) as its last step, and reports,
exports and :meth:`LayerStore.read_current` use published runs only, so old and
new layers are never mixed.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workpulse import hr
from workpulse.operators import analyses, drivers, features, ingest, quality, repeats, summaries
from workpulse.sources import tables
from workpulse.sources.export import export_csv, read_export
from workpulse.sources.store import PUBLISHED, LayerStore, new_version

# Export name -> stored layer it comes from.
EXPORTS = (
    ("hr_employee_analytics", "gold"),
    ("hr_attrition_drivers", "attrition_drivers"),
    ("hr_department_summary", "department_summary"),
    ("hr_job_role_summary", "job_role_summary"),
)

EXPORTED = "exports"

ANALYSES = {
    "executive_kpis": analyses.executive_kpis,
    "department_analysis": analyses.department_analysis,
    "job_role_analysis": analyses.job_role_analysis,
    "overtime_travel": analyses.overtime_travel,
    "age_tenure_cohorts": analyses.age_tenure_cohorts,
    "employee_experience": analyses.employee_experience,
    "compensation_career": analyses.compensation_career,
    "distance_stock_options": analyses.distance_stock_options,
    "factor_band_analysis": analyses.factor_band_analysis,
}

MANIFEST_SCHEMA = T.StructType([T.StructField("export_name", T.StringType()),
                                T.StructField("row_count", T.LongType())])


def input_tag(spark: SparkSession, source_dir: str, *parameters: object) -> str:
    """A name for the delivered data files, by path, size and time of change, and the parameters of a run."""
    found = reduce(DataFrame.unionByName, [
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{source_dir.rstrip('/')}/{name}.parquet")
        .select("path", "length", "modificationTime") for name in (tables.EXTRACT_ROWS, tables.EXTRACT_FILES)])
    files = found.agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0]
    return hashlib.sha256(repr((files, parameters)).encode()).hexdigest()[:12]


@dataclass
class Refresh:
    """One refresh of the workforce model from a source directory into a layer store."""

    spark: SparkSession
    source_dir: str
    store: LayerStore
    expected_rows: int | None = None
    expected_leavers: int | None = None
    version: str | None = None

    def _version(self) -> str:
        if self.version is None:
            tag = input_tag(self.spark, self.source_dir, self.expected_rows, self.expected_leavers)
            self.version = self.store.unfinished_run(tag) or f"{new_version()}-{tag}"
        return self.version

    def _stage(self, layer: str, build) -> DataFrame:
        v = self._version()
        if not self.store.is_committed(layer, v):
            self.store.write(build(), layer, v)
        return self.store.read(layer, v)

    def raw(self) -> DataFrame:
        return self._stage("raw", lambda: ingest.land(
            tables.extract_rows(self.spark, self.source_dir),
            tables.extract_files(self.spark, self.source_dir)))

    def typed(self) -> DataFrame:
        typed = self._stage("typed", lambda: ingest.type_fields(self.raw()))
        self._stage("load_summary", lambda: summaries.load_summary(typed, self.repeated(typed)))
        return typed

    def repeated(self, typed: DataFrame) -> DataFrame:
        """The employee numbers on several typed rows, found once for all counts of employees in the run."""
        return self._stage("repeated_numbers", lambda: repeats.repeated_numbers(typed))

    def gold(self) -> DataFrame:
        gold = self._stage("gold", lambda: features.enrich(self.typed()))
        repeated = self.repeated(gold)
        self._stage("attrition_drivers", lambda: drivers.attrition_drivers(gold, repeated))
        self._stage("workforce_summary", lambda: summaries.workforce_summary(gold, repeated))
        self._stage("department_summary", lambda: summaries.department_summary(gold, repeated))
        self._stage("job_role_summary", lambda: summaries.job_role_summary(gold, repeated))
        return gold

    def expected(self) -> DataFrame:
        if self.expected_rows is not None and self.expected_leavers is not None:
            return quality.fixed_totals(self.spark, self.expected_rows, self.expected_leavers)
        declared = self.control_totals()
        if self.expected_rows is not None:
            declared = declared.withColumn("expected_rows", F.lit(self.expected_rows).cast("long"))
        if self.expected_leavers is not None:
            declared = declared.withColumn("expected_leavers", F.lit(self.expected_leavers).cast("long"))
        return declared

    def control_totals(self) -> DataFrame:
        """expected_rows and expected_leavers where the caller gave none: what the senders declared."""
        return quality.expected_totals(tables.extract_files(self.spark, self.source_dir))

    def check(self) -> DataFrame:
        """Run the checks on the stored layers and store the report (before any gate decision)."""
        v = self._version()
        gold = self.gold()

        def build():
            results = quality.check_results(self.store.read("typed", v), gold,
                                            self.store.read("attrition_drivers", v), self.expected(),
                                            repeated=self.repeated(gold))
            return quality.quality_report(results)
        return self._stage("quality_report", build)

    def analyse(self) -> None:
        """On a passing report, store the analyses and the source reconciliation."""
        v = self._version()
        gold = self.store.read("gold", v)
        for name, fn in ANALYSES.items():
            self._stage(name, lambda fn=fn: fn(gold))
        self._stage("top_attrition_lifts",
                    lambda: analyses.top_attrition_lifts(self.store.read("attrition_drivers", v)))
        self._stage("source_reconciliation",
                    lambda: summaries.source_reconciliation(self.store.read("typed", v), self.repeated(gold)))

    def run(self, export: bool = True) -> DataFrame:
        """All stages in order; returns the stored quality report.

        When a check fails, the run is published with its report, nothing is
        exported and :class:`quality.QualityGateFailed` is raised.
        """
        report = self.check()
        if not quality.failing_checks(report):
            self.analyse()
            if export:
                export_tables(self.spark, self.store, self._version())
        self.store.publish(self._version())
        quality.require_pass(report)
        return report


def export_tables(spark: SparkSession, store: LayerStore, version: str) -> DataFrame:
    """Export Gold and three summaries of one run as CSV; returns export_name, row_count.

    Raises :class:`quality.QualityGateFailed`, writing nothing, unless the
    run's own report passes.  All exports go to one fresh folder, which becomes the
    current one in a single step once it is complete.
    """
    quality.require_pass(store.read("quality_report", version))
    manifest = []
    folder = store.new_path(EXPORTED, version)
    for name, layer in EXPORTS:
        df = store.read(layer, version)
        if layer == "gold":
            df = df.drop(*hr.EXPORT_DROPPED)
        export_csv(df, folder, name, single_file=(layer != "gold"))
        manifest.append((name, read_export(spark, folder, name, df.schema).count()))
    store.record(EXPORTED, version, folder)
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def gated_export(spark: SparkSession, store: LayerStore) -> DataFrame:
    """Export the published run, if its report passes; see :func:`export_tables`."""
    version = store.published_version()
    if version is None:
        raise quality.QualityGateFailed("no published run with a quality report")
    return export_tables(spark, store, version)


def current_export(spark: SparkSession, store: LayerStore, name: str, schema: T.StructType) -> DataFrame:
    """The export of this name that belongs to the latest published run with exports."""
    log = store.commits(refresh=True)
    published = {r.version for r in log if r.layer == PUBLISHED}
    folders = [r.path for r in log if r.layer == EXPORTED and r.version in published]
    if not folders:
        raise LookupError(f"no published run has exports in {store.root}")
    return read_export(spark, folders[-1], name, schema)
