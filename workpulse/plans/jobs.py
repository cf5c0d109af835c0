"""Every job as a function of (spark, source_dir) returning a DataFrame.

``source_dir`` holds the delivered tables as Parquet (employee_extract_rows,
extract_files, business_units, report_views).  Jobs that store layers keep
them in a store under the session's shared checkpoint directory
(:mod:`workpulse.sources.workspace`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workpulse import hr
from workpulse.operators import (analyses, controls, drift, drivers, factor_model, features, groups, ingest, measures, quality,
                                 repeats, reports, restatements, spelling, staff, summaries, versions, views)
from workpulse.operators import quarantine as screening
from workpulse.plans.layers import drivers_table, gold_layer, typed_layer
from workpulse.plans import publish
from workpulse.plans.refresh import MANIFEST_SCHEMA, Refresh, gated_export
from workpulse.sources import tables
from workpulse.sources.store import LayerStore
from workpulse.sources.workspace import store_root


def layer_store(spark: SparkSession, source_dir: str) -> LayerStore:
    return LayerStore(spark, store_root(spark, source_dir))


def clean_store(spark: SparkSession, source_dir: str) -> LayerStore:
    return LayerStore(spark, store_root(spark, source_dir, "clean-workforce"))


# ---- landing and typing -------------------------------------------------------------------

def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every extract line as text with normalised names and lineage; store it as the raw layer."""
    store = layer_store(spark, source_dir)
    raw = ingest.land(tables.extract_rows(spark, source_dir), tables.extract_files(spark, source_dir))
    return store.read("raw", store.write(raw, "raw"))


def silver_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the delivered lines, type them and store the typed employee table with its load summary."""
    store = layer_store(spark, source_dir)
    version = store.write(ingest.type_fields(bronze_ingest(spark, source_dir)), "typed")
    typed = store.read("typed", version)
    store.write(summaries.load_summary(typed, repeats.repeated_numbers(typed)), "load_summary", version)
    return typed


def employee_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    typed = typed_layer(spark, source_dir)
    return features.select_features(
        typed, [t for _, t, _ in hr.BANDS], keep=[hr.KEY, *[s for s, _, _ in hr.BANDS]])


def employee_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.select_features(
        typed_layer(spark, source_dir),
        ["attrition_flag", "retained_flag", *[t for _, t, _ in hr.LABELS]])


def factor_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.select_features(
        typed_layer(spark, source_dir),
        [*hr.FACTOR_FLAGS, "descriptive_factor_count", "descriptive_factor_band",
         "descriptive_indicator_is_predictive"])


def standardised_employees(spark, source_dir):
    """The typed table with one spelling for each text category; the spellings that changed are stored."""
    store = layer_store(spark, source_dir)
    version = store.write(spelling.changed_spellings(typed_layer(spark, source_dir)), "changed_spellings")
    return spelling.standardise(typed_layer(spark, source_dir, lineage=True), store.read("changed_spellings", version))


def raw_sample(spark, source_dir, rows=10):
    """Some extract lines as delivered: the source fields under their own names, nothing changed."""
    return analyses.sample_rows(tables.extract_rows(spark, source_dir).select(*hr.SOURCE_FIELDS), rows)


def first_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.first_rows(typed_layer(spark, source_dir, lineage=True), 20)


# ---- summaries and analyses ---------------------------------------------------------------

def load_summary(spark, source_dir):
    return summaries.load_summary(typed_layer(spark, source_dir))


def source_reconciliation(spark, source_dir):
    return summaries.source_reconciliation(typed_layer(spark, source_dir))


def workforce_summary(spark, source_dir):
    return summaries.workforce_summary(gold_layer(spark, source_dir))


def attrition_drivers(spark, source_dir):
    return drivers_table(spark, source_dir)


def department_summary(spark, source_dir):
    return summaries.department_summary(gold_layer(spark, source_dir))


def job_role_summary(spark, source_dir):
    return summaries.job_role_summary(gold_layer(spark, source_dir))


def ranked_summary(spark, source_dir):
    """Drivers, departments and job roles, each list ranked by attrition."""
    gold = gold_layer(spark, source_dir)
    repeated = repeats.repeated_numbers(gold)
    return analyses.ranked_summary(drivers.attrition_drivers(gold, repeated), summaries.department_summary(gold, repeated),
                                   summaries.job_role_summary(gold, repeated))


def executive_kpis(spark, source_dir):
    return analyses.executive_kpis(gold_layer(spark, source_dir))


def department_analysis(spark, source_dir):
    return analyses.department_analysis(gold_layer(spark, source_dir))


def job_role_analysis(spark, source_dir):
    return analyses.job_role_analysis(gold_layer(spark, source_dir))


def overtime_travel(spark, source_dir):
    return analyses.overtime_travel(gold_layer(spark, source_dir))


def age_tenure_cohorts(spark, source_dir):
    return analyses.age_tenure_cohorts(gold_layer(spark, source_dir))


def employee_experience(spark, source_dir):
    return analyses.employee_experience(gold_layer(spark, source_dir))


def compensation_career(spark, source_dir):
    return analyses.compensation_career(gold_layer(spark, source_dir))


def distance_stock_options(spark, source_dir):
    return analyses.distance_stock_options(gold_layer(spark, source_dir))


def factor_band_analysis(spark, source_dir):
    return analyses.factor_band_analysis(gold_layer(spark, source_dir))


def top_attrition_lifts(spark, source_dir):
    return analyses.top_attrition_lifts(drivers_table(spark, source_dir))


def unit_attrition_summary(spark, source_dir):
    return controls.unit_attrition_summary(gold_layer(spark, source_dir),
                                           tables.business_units(spark, source_dir))


def unit_driver_lift(spark, source_dir):
    return drivers.unit_driver_lift(gold_layer(spark, source_dir))


def segment_pair_search(spark, source_dir):
    """Combinations of two dimensions' categories by attrition lift, to see what to look into first."""
    return drivers.segment_pairs(gold_layer(spark, source_dir))


def fairness_monitoring(spark, source_dir):
    """Outcomes of gender, marital status and age groups, beside those of peers in the same jobs."""
    return groups.fairness(gold_layer(spark, source_dir))


def privacy_review(spark, source_dir):
    """Slicer selections that cover so few employees that their figures could reveal individuals."""
    return groups.revealing_selections(gold_layer(spark, source_dir))


def privacy_safe_summary(spark, source_dir):
    """Attrition by department and job role for sharing: totals do not give away the small groups that are hidden."""
    return groups.shareable_summary(publish.clean_workforce(spark, source_dir, clean_store(spark, source_dir)))


def workforce_restatements(spark, source_dir):
    """What each delivered file changed in the reported headcount, attrition and income."""
    return restatements.restatements(typed_layer(spark, source_dir), tables.extract_files(spark, source_dir))


def delivery_drift(spark, source_dir):
    """How far each delivered file's values are from those of all files, field by field."""
    return drift.delivery_drift(typed_layer(spark, source_dir))


def tenure_retention_curve(spark, source_dir):
    """After how many years at the company people in each job role leave."""
    files = tables.extract_files(spark, source_dir)
    return staff.retention_curve(versions.latest_versions(versions.with_delivery(typed_layer(spark, source_dir), files)))


def small_segment_trend(spark, source_dir):
    """Attrition per department and month, from the monthly staff lists."""
    return staff.attrition_by_month(*[tables.read_table(spark, source_dir, t) for t in (
        tables.STAFF_LIST_ROWS, tables.STAFF_LISTS, tables.RETENTION_MEASURES)])


def retention_measure_effect(spark, source_dir):
    """Whether each measure to keep staff lowered attrition, compared with countries without one."""
    return staff.measure_effect(*[tables.read_table(spark, source_dir, t) for t in (
        tables.STAFF_LIST_ROWS, tables.STAFF_LISTS, tables.BUSINESS_UNITS, tables.RETENTION_MEASURES)])


def approx_headcount_by_dimension(spark, source_dir):
    return drivers.approx_headcount_by_dimension(gold_layer(spark, source_dir))


def approx_driver_headcount_error(spark, source_dir):
    """How far the approximate headcounts are off, to watch the sketch as the data grow."""
    return drivers.approx_headcount_error(gold_layer(spark, source_dir))


def approx_unit_headcount(spark, source_dir):
    return controls.approx_unit_headcount(typed_layer(spark, source_dir))


def attrition_factor_model(spark, source_dir):
    return factor_model.attrition_factor_model(spark, gold_layer(spark, source_dir))


def extract_control_check(spark, source_dir):
    return controls.extract_control_check(tables.extract_rows(spark, source_dir),
                                          tables.extract_files(spark, source_dir))


def duplicate_keys(spark, source_dir):
    return versions.duplicate_keys(typed_layer(spark, source_dir))


# ---- measures and dashboard datasets ------------------------------------------------------

def headcount_measures_by_department(spark, source_dir):
    return measures.evaluate(gold_layer(spark, source_dir),
                             ["headcount", "attritions", "retained_employees", "attrition_rate",
                              "retention_rate"], by=["department"], drop_blank=False)


AVERAGE_MEASURES = (
    "average_age", "average_monthly_income", "average_years_at_company", "average_job_satisfaction",
    "average_environment_satisfaction", "average_work_life_balance", "average_job_involvement",
    "average_distance_from_home", "average_salary_hike", "average_years_since_promotion",
    "average_training_sessions",
)


def average_measures_by_job_role(spark, source_dir):
    return measures.evaluate(gold_layer(spark, source_dir), list(AVERAGE_MEASURES),
                             by=["job_role"], drop_blank=False)


def overtime_measures_by_overtime(spark, source_dir):
    return measures.evaluate(gold_layer(spark, source_dir),
                             ["headcount", "overtime_employees", "overtime_rate", "attrition_rate",
                              "overtime_attrition_rate", "non_overtime_attrition_rate",
                              "overtime_attrition_gap"], by=["over_time"])


def low_satisfaction_measures_by_department(spark, source_dir):
    return measures.evaluate(gold_layer(spark, source_dir),
                             ["headcount", "low_satisfaction_employees", "low_satisfaction_rate",
                              "elevated_employees", "elevated_rate"], by=["department"],
                             drop_blank=False)


def driver_table_measures(spark, source_dir):
    return reports.driver_table_measures(drivers_table(spark, source_dir))


def saved_view_measures(spark, source_dir):
    return reports.saved_view_measures(gold_layer(spark, source_dir),
                                       tables.report_views(spark, source_dir))


def saved_view_dashboards(spark, source_dir):
    """The data behind every dashboard visual under each saved slicer selection."""
    return views.saved_view_dashboards(gold_layer(spark, source_dir), tables.report_views(spark, source_dir))


def measure_evaluation_any_context(spark, source_dir, measure_names=None, by=("department",),
                                   filters=None):
    """Any named measures under any grouping and slicers (default: all Gold measures, per department).

    The measures must belong to one table, Gold or the drivers table, as ``by``
    and ``filters`` name columns of it.
    """
    names = measure_names or measures.measure_names("gold")
    of = {measures.MEASURES[n].table for n in names}
    if len(of) > 1:
        raise ValueError("measures of Gold and of the drivers table need a call each")
    table = gold_layer(spark, source_dir) if of == {"gold"} else drivers_table(spark, source_dir)
    return measures.evaluate(table, names, by=by, filters=filters)


def dashboard_dataset(name: str):
    def job(spark, source_dir, filters=None):
        return reports.dataset(gold_layer(spark, source_dir), name, filters)
    job.__name__ = name
    job.__doc__ = f"The dashboard dataset {name} over Gold, under slicer selections (Gold column to values) if given."
    return job


# Dashboard datasets, one job per visual.
v_overview_cards = dashboard_dataset("v_overview_cards")
v_headcount_by_department = dashboard_dataset("v_headcount_by_department")
v_headcount_by_role = dashboard_dataset("v_headcount_by_role")
v_attritions_by_department = dashboard_dataset("v_attritions_by_department")
v_department_role_matrix = dashboard_dataset("v_department_role_matrix")
v_overtime_cards = dashboard_dataset("v_overtime_cards")
v_rate_by_role = dashboard_dataset("v_rate_by_role")
v_rate_by_overtime = dashboard_dataset("v_rate_by_overtime")
v_rate_by_travel = dashboard_dataset("v_rate_by_travel")
v_age_tenure_matrix = dashboard_dataset("v_age_tenure_matrix")
v_experience_cards = dashboard_dataset("v_experience_cards")
v_rate_by_job_satisfaction = dashboard_dataset("v_rate_by_job_satisfaction")
v_rate_by_work_life_balance = dashboard_dataset("v_rate_by_work_life_balance")
v_rate_by_environment = dashboard_dataset("v_rate_by_environment")
v_experience_matrix = dashboard_dataset("v_experience_matrix")
v_factor_bands = dashboard_dataset("v_factor_bands")
v_compensation_cards = dashboard_dataset("v_compensation_cards")
v_income_by_role = dashboard_dataset("v_income_by_role")
v_income_by_level = dashboard_dataset("v_income_by_level")
v_income_against_rate = dashboard_dataset("v_income_against_rate")
v_rate_by_income_band = dashboard_dataset("v_rate_by_income_band")
v_rate_by_promotion_wait = dashboard_dataset("v_rate_by_promotion_wait")
v_role_level_matrix = dashboard_dataset("v_role_level_matrix")
v_key_results = dashboard_dataset("v_key_results")
v_rate_by_department = dashboard_dataset("v_rate_by_department")
v_retained_against_left = dashboard_dataset("v_retained_against_left")
v_role_career_profile = dashboard_dataset("v_role_career_profile")
v_role_overtime_matrix = dashboard_dataset("v_role_overtime_matrix")
v_rate_by_age_band = dashboard_dataset("v_rate_by_age_band")


def v_driver_lift(spark, source_dir, dimensions=None):
    return reports.driver_lift(drivers_table(spark, source_dir), dimensions)


# ---- quality ------------------------------------------------------------------------------

def quality_check(name: str):
    """A job running one check over layers built from the source tables."""
    def job(spark, source_dir, expected_total=None):
        typed = typed_layer(spark, source_dir)
        gold = features.enrich(typed) if name in ("dq_layer_parity", "dq_factor_range",
                                                   "dq_non_predictive", "dq_drivers_not_empty") else None
        drv = drivers.attrition_drivers(gold) if name == "dq_drivers_not_empty" else None
        expected = None
        if name in ("dq_row_count", "dq_control_total"):
            expected = (quality.expected_totals(tables.extract_files(spark, source_dir)) if expected_total is None
                        else quality.fixed_totals(spark, expected_total, expected_total))
        return quality.check_results(typed, gold, drv, expected, only=(name,))
    job.__name__ = name
    job.__doc__ = (f"The {name} data-quality check on layers built from the source tables.  ``expected_total`` replaces "
                   "the senders' declared total in the two checks that compare with one.")
    return job


# The seventeen checks, one job each.
dq_row_count = quality_check("dq_row_count")
dq_layer_parity = quality_check("dq_layer_parity")
dq_required_fields = quality_check("dq_required_fields")
dq_unique_key = quality_check("dq_unique_key")
dq_duplicate_rows = quality_check("dq_duplicate_rows")
dq_attrition_domain = quality_check("dq_attrition_domain")
dq_overtime_domain = quality_check("dq_overtime_domain")
dq_survey_range = quality_check("dq_survey_range")
dq_performance_domain = quality_check("dq_performance_domain")
dq_non_negative = quality_check("dq_non_negative")
dq_tenure_within_career = quality_check("dq_tenure_within_career")
dq_durations_within_tenure = quality_check("dq_durations_within_tenure")
dq_constant_fields = quality_check("dq_constant_fields")
dq_control_total = quality_check("dq_control_total")
dq_factor_range = quality_check("dq_factor_range")
dq_non_predictive = quality_check("dq_non_predictive")
dq_drivers_not_empty = quality_check("dq_drivers_not_empty")


def _reported(refresh: Refresh, export: bool = True) -> DataFrame:
    """The report of a run, which also comes with the error of a failing gate."""
    try:
        return refresh.run(export)
    except quality.QualityGateFailed as failed:
        if failed.report is None:
            raise
        return failed.report


def quality_gate_run(spark, source_dir, expected_rows=None, expected_leavers=None):
    """Rebuild the layers, run every check on them and store the report, which is returned even when a check failed.

    :meth:`workpulse.plans.refresh.Refresh.run` raises an error in that case.
    """
    return _reported(Refresh(spark, source_dir, layer_store(spark, source_dir), expected_rows, expected_leavers), export=False)


def quality_status(spark, source_dir):
    store = layer_store(spark, source_dir)
    if store.published_version() is None:
        quality_gate_run(spark, source_dir)
    return quality.quality_status(store.read_current("quality_report"))


def gated_export_run(spark, source_dir):
    """Export when the stored report passes; on a failed or missing report nothing is written
    and no export row is returned."""
    store = layer_store(spark, source_dir)
    try:
        return gated_export(spark, store)
    except quality.QualityGateFailed:
        return spark.createDataFrame([], MANIFEST_SCHEMA)


def end_to_end_refresh(spark, source_dir, expected_rows=None, expected_leavers=None):
    """Refresh everything and return the stored quality report, also when a check failed and nothing was exported."""
    return _reported(Refresh(spark, source_dir, layer_store(spark, source_dir), expected_rows, expected_leavers))


def publish_workforce(spark, source_dir, expected_rows=None, expected_leavers=None):
    """Publish a clean current workforce; when a check fails, earlier exports stay and no row is returned."""
    store = clean_store(spark, source_dir)
    try:
        return publish.publish_workforce(spark, source_dir, store, expected_rows, expected_leavers)
    except quality.QualityGateFailed:
        return spark.createDataFrame([], "export_name string, row_count long, headcount long, attritions long")


# ---- versions and screening ---------------------------------------------------------------

def current_employees_upsert(spark, source_dir, file_ids=None):
    """Merge delivered versions into the stored current employees; returns the current record of each.

    ``file_ids`` restricts the merge to these deliveries; by default all take part.
    """
    store = layer_store(spark, source_dir)
    rows = typed_layer(spark, source_dir)
    if file_ids is not None:
        rows = rows.filter(F.col("file_id").isin(list(file_ids)))
    known = store.read("current_employees") if store.latest_version("current_employees") else None
    merged = versions.merge_current(known, versions.with_delivery(rows, tables.extract_files(spark, source_dir)))
    return store.read("current_employees", store.write(merged, "current_employees"))


def employee_version_history(spark, source_dir):
    """Every delivered version of each employee, newest first, to audit corrections and transfers."""
    return versions.version_history(typed_layer(spark, source_dir), tables.extract_files(spark, source_dir))


def row_quarantine(spark, source_dir):
    """Screen typed rows; store clean and quarantined rows as two tables; return the quarantined ones."""
    store = layer_store(spark, source_dir)
    raw = ingest.land(tables.extract_rows(spark, source_dir), tables.extract_files(spark, source_dir))
    version = store.write(screening.screen(raw), "screened_rows")  # the rules run once, then the rows are dealt out
    screened = store.read("screened_rows", version)
    store.write(screening.quarantined_rows(screened), "quarantined_rows", version)
    store.write(screening.clean_rows(screened), "clean_rows", version)
    return store.read("quarantined_rows", version).select("file_id", "line_number", hr.KEY, "reasons")
