"""Reference SQL (DuckDB dialect) stating what the jobs return, for testing them.

Each statement reads the delivered tables registered as views under their
own names (employee_extract_rows, extract_files, business_units,
report_views).  The typed and Gold layers are restated here in SQL, rule by
rule, so the tests compare two independent formulations.  Rounding goes
through the value's shortest decimal text, half up, which is how Spark
rounds doubles.
"""

from __future__ import annotations

from workpulse import hr

# Source header -> typed column, with the typing rule applied to it.
_INT_TEXT = r"'^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*$'"


def _typed_select() -> str:
    cols = []
    for src, name in zip(hr.SOURCE_FIELDS, hr.FIELDS):
        if name in hr.TEXT_FIELDS:
            cols.append(f"trim(\"{src}\", ' ') AS {name}")
        else:
            cols.append(f"TRY_CAST(regexp_extract(\"{src}\", {_INT_TEXT}, 1) AS INTEGER) AS {name}")
    return ",\n    ".join(cols)


TYPED_CTE = f"""typed AS (
  SELECT
    {_typed_select()},
    file_id, unit_id, line_number
  FROM employee_extract_rows
)"""

GOLD_CTE = TYPED_CTE + """,
flagged AS (
  SELECT *,
    CASE WHEN attrition = 'Yes' THEN 1 ELSE 0 END AS attrition_flag,
    CASE WHEN attrition = 'No' THEN 1 ELSE 0 END AS retained_flag,
    CASE WHEN age < 25 THEN '1. Under 25' WHEN age <= 34 THEN '2. 25–34'
         WHEN age <= 44 THEN '3. 35–44' WHEN age <= 54 THEN '4. 45–54' ELSE '5. 55+' END AS age_band,
    CASE WHEN years_at_company < 1 THEN '1. Under 1 year' WHEN years_at_company <= 2 THEN '2. 1–2 years'
         WHEN years_at_company <= 5 THEN '3. 3–5 years' WHEN years_at_company <= 10 THEN '4. 6–10 years'
         ELSE '5. 11+ years' END AS tenure_band,
    CASE WHEN monthly_income < 3000 THEN '1. Under 3,000' WHEN monthly_income < 5000 THEN '2. 3,000–4,999'
         WHEN monthly_income < 10000 THEN '3. 5,000–9,999' ELSE '4. 10,000+' END AS income_band,
    CASE WHEN distance_from_home <= 5 THEN '1. 1–5' WHEN distance_from_home <= 10 THEN '2. 6–10'
         WHEN distance_from_home <= 20 THEN '3. 11–20' ELSE '4. 21+' END AS distance_band,
    CASE education WHEN 1 THEN '1. Below College' WHEN 2 THEN '2. College' WHEN 3 THEN '3. Bachelor'
         WHEN 4 THEN '4. Master' WHEN 5 THEN '5. Doctor' END AS education_label,
    CASE environment_satisfaction WHEN 1 THEN '1. Low' WHEN 2 THEN '2. Medium' WHEN 3 THEN '3. High'
         WHEN 4 THEN '4. Very High' END AS environment_satisfaction_label,
    CASE job_involvement WHEN 1 THEN '1. Low' WHEN 2 THEN '2. Medium' WHEN 3 THEN '3. High'
         WHEN 4 THEN '4. Very High' END AS job_involvement_label,
    CASE job_satisfaction WHEN 1 THEN '1. Low' WHEN 2 THEN '2. Medium' WHEN 3 THEN '3. High'
         WHEN 4 THEN '4. Very High' END AS job_satisfaction_label,
    CASE relationship_satisfaction WHEN 1 THEN '1. Low' WHEN 2 THEN '2. Medium' WHEN 3 THEN '3. High'
         WHEN 4 THEN '4. Very High' END AS relationship_satisfaction_label,
    CASE work_life_balance WHEN 1 THEN '1. Poor' WHEN 2 THEN '2. Fair' WHEN 3 THEN '3. Good'
         WHEN 4 THEN '4. Excellent' END AS work_life_balance_label,
    CASE performance_rating WHEN 3 THEN '3. Excellent' WHEN 4 THEN '4. Outstanding' END
         AS performance_rating_label,
    CASE WHEN years_since_last_promotion = 0 THEN '1. Less than 1 year'
         WHEN years_since_last_promotion <= 2 THEN '2. 1–2 years'
         WHEN years_since_last_promotion <= 5 THEN '3. 3–5 years' ELSE '4. 6+ years' END AS promotion_wait_band,
    CASE WHEN over_time = 'Yes' THEN 1 ELSE 0 END AS factor_overtime,
    CASE WHEN business_travel = 'Travel_Frequently' THEN 1 ELSE 0 END AS factor_frequent_travel,
    CASE WHEN job_satisfaction <= 2 THEN 1 ELSE 0 END AS factor_low_job_satisfaction,
    CASE WHEN work_life_balance <= 2 THEN 1 ELSE 0 END AS factor_poor_work_life_balance,
    CASE WHEN environment_satisfaction <= 2 THEN 1 ELSE 0 END AS factor_low_environment_satisfaction,
    CASE WHEN stock_option_level = 0 THEN 1 ELSE 0 END AS factor_no_stock_options,
    CASE WHEN distance_from_home > 10 THEN 1 ELSE 0 END AS factor_long_commute
  FROM typed
),
scored AS (
  SELECT *, (factor_overtime + factor_frequent_travel + factor_low_job_satisfaction
      + factor_poor_work_life_balance + factor_low_environment_satisfaction
      + factor_no_stock_options + factor_long_commute) AS descriptive_factor_count
  FROM flagged
),
gold AS (
  SELECT *,
    CASE WHEN descriptive_factor_count <= 2 THEN '1. Low' WHEN descriptive_factor_count <= 4 THEN '2. Moderate'
         ELSE '3. Elevated' END AS descriptive_factor_band,
    false AS descriptive_indicator_is_predictive
  FROM scored
)"""


def _r(expr: str, places: int) -> str:
    """Half-up rounding on the shortest decimal text of a double (Spark's rounding)."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,20)), {places}) AS DOUBLE)"


def _dims_union(source: str, extra: str = "") -> str:
    parts = []
    for name, column in hr.DIMENSIONS:
        parts.append(f"SELECT {extra}'{name}' AS dimension, CAST({column} AS VARCHAR) AS category, "
                     f"employee_number, attrition_flag, monthly_income, years_at_company, job_satisfaction "
                     f"FROM {source}")
    return "\n  UNION ALL ".join(parts)


DRIVERS_CTE = GOLD_CTE + f""",
stacked AS (
  {_dims_union('gold')}
),
per_cat AS (
  SELECT dimension, category,
    CAST(count(DISTINCT employee_number) AS BIGINT) AS headcount,
    CAST(sum(attrition_flag) AS BIGINT) AS attritions,
    avg(attrition_flag) AS attrition_rate,
    avg(monthly_income) AS average_monthly_income,
    avg(years_at_company) AS average_years_at_company,
    avg(job_satisfaction) AS average_job_satisfaction
  FROM stacked GROUP BY dimension, category
),
company AS (SELECT avg(attrition_flag) AS company_attrition_rate FROM gold),
drivers AS (
  SELECT dimension, category, headcount, attritions, attrition_rate, company_attrition_rate,
    CASE WHEN company_attrition_rate = 0 THEN NULL ELSE attrition_rate / company_attrition_rate END
      AS attrition_lift,
    average_monthly_income, average_years_at_company, average_job_satisfaction
  FROM per_cat, company
)"""


def _core(extra: str, keys: str, order: str, rate: str = "attrition_rate",
          attritions: str | None = "attritions") -> str:
    att = f"CAST(sum(attrition_flag) AS BIGINT) AS {attritions}," if attritions else ""
    return (f"WITH {GOLD_CTE}\nSELECT {keys}, CAST(count(DISTINCT employee_number) AS BIGINT) AS headcount, "
            f"{att} {_r('avg(attrition_flag)', 4)} AS {rate}{extra}\n"
            f"FROM gold GROUP BY {keys} ORDER BY {order}")


def _measure_counts(cond: str) -> str:
    return f"CAST(NULLIF(count(DISTINCT CASE WHEN {cond} THEN employee_number END), 0) AS BIGINT)"


def _rate_by(key: str) -> str:
    return (f"WITH {GOLD_CTE}, g AS (SELECT {key}, {_measure_counts(chr(39).join(['attrition = ', 'Yes', '']))} AS a, "
            f"{_measure_counts('true')} AS h FROM gold GROUP BY {key})\n"
            f"SELECT {key}, CAST(a AS DOUBLE) / h AS attrition_rate FROM g WHERE a IS NOT NULL")


ROW_RULES_SQL = {
    "dq_required_fields": " OR ".join(f"{c} IS NULL" for c in hr.REQUIRED_FIELDS),
    "dq_attrition_domain": "attrition IS NULL OR attrition NOT IN ('Yes', 'No')",
    "dq_overtime_domain": "over_time IS NULL OR over_time NOT IN ('Yes', 'No')",
    "dq_survey_range": " OR ".join(f"coalesce({c} NOT BETWEEN 1 AND 4, false)" for c in hr.SURVEY_FIELDS),
    "dq_performance_domain": "coalesce(performance_rating NOT IN (3, 4), false)",
    "dq_non_negative": " OR ".join(f"coalesce({c} < 0, false)" for c in hr.NON_NEGATIVE_FIELDS),
    "dq_tenure_within_career": "coalesce(years_at_company > total_working_years, false)",
    "dq_durations_within_tenure": " OR ".join(f"coalesce({c} > years_at_company, false)"
                                             for c in hr.WITHIN_TENURE_FIELDS),
    "dq_constant_fields": ("coalesce(employee_count <> 1, false) OR coalesce(over18 <> 'Y', false) "
                           "OR coalesce(standard_hours <> 80, false)"),
}


def _check(name: str, value_sql: str, source: str = "typed", cte: str = TYPED_CTE) -> str:
    return (f"WITH {cte}, v AS (SELECT CAST(({value_sql}) AS BIGINT) AS x FROM {source})\n"
            f"SELECT '{name}' AS check_name, CASE WHEN x = 0 THEN 'PASS' ELSE 'FAIL' END AS status, "
            f"x AS failed_rows_or_delta FROM v")


def reference_queries() -> dict[str, str]:
    q: dict[str, str] = {}
    means5 = ", ".join(f"{_r(f'avg({c})', 2)} AS average_{c}" for c in
                       ("age", "monthly_income", "years_at_company", "job_satisfaction", "work_life_balance"))
    q["executive_kpis"] = (
        f"WITH {GOLD_CTE}\nSELECT CAST(count(DISTINCT employee_number) AS BIGINT) AS headcount, "
        f"CAST(sum(attrition_flag) AS BIGINT) AS attritions, CAST(sum(retained_flag) AS BIGINT) AS retained_employees, "
        f"{_r('avg(attrition_flag)', 4)} AS attrition_rate, {means5} FROM gold")
    q["department_analysis"] = _core(
        f", {_r('avg(monthly_income)', 2)} AS average_monthly_income, "
        f"{_r('avg(job_satisfaction)', 2)} AS average_job_satisfaction, "
        f"{_r(chr(39).join(['avg(CASE WHEN over_time = ', 'Yes', ' THEN 1.0 ELSE 0.0 END)']), 4)} AS overtime_rate",
        "department", "attrition_rate DESC NULLS LAST, department ASC NULLS FIRST")
    q["job_role_analysis"] = _core(
        f", {_r('avg(monthly_income)', 2)} AS average_monthly_income, "
        f"{_r('avg(years_at_company)', 2)} AS average_years_at_company",
        "job_role", "attrition_rate DESC NULLS LAST, job_role ASC NULLS FIRST")
    inc = f", {_r('avg(monthly_income)', 2)} AS average_monthly_income"
    q["overtime_travel"] = _core(inc, "over_time, business_travel",
                                 "attrition_rate DESC NULLS LAST, over_time NULLS FIRST, business_travel NULLS FIRST")
    q["age_tenure_cohorts"] = _core(inc, "age_band, tenure_band", "age_band NULLS FIRST, tenure_band NULLS FIRST")
    q["employee_experience"] = _core(
        f", {_r('avg(environment_satisfaction)', 2)} AS average_environment_satisfaction, "
        f"{_r('avg(job_involvement)', 2)} AS average_job_involvement",
        "job_satisfaction_label, work_life_balance_label",
        "job_satisfaction_label NULLS FIRST, work_life_balance_label NULLS FIRST")
    q["compensation_career"] = (
        f"WITH {GOLD_CTE}\nSELECT job_level, income_band, CAST(count(DISTINCT employee_number) AS BIGINT) AS headcount, "
        f"{_r('avg(monthly_income)', 2)} AS average_monthly_income, "
        f"{_r('avg(percent_salary_hike)', 2)} AS average_salary_hike_pct, "
        f"{_r('avg(years_since_last_promotion)', 2)} AS average_years_since_promotion, "
        f"{_r('avg(attrition_flag)', 4)} AS attrition_rate FROM gold GROUP BY job_level, income_band "
        f"ORDER BY job_level NULLS FIRST, income_band NULLS FIRST")
    q["distance_stock_options"] = _core(inc, "distance_band, stock_option_level",
                                        "attrition_rate DESC NULLS LAST, distance_band NULLS FIRST, "
                                        "stock_option_level NULLS FIRST")
    q["factor_band_analysis"] = _core(
        f", {_r('avg(monthly_income)', 2)} AS average_monthly_income, "
        f"{_r('avg(job_satisfaction)', 2)} AS average_job_satisfaction, "
        f"{_r('avg(work_life_balance)', 2)} AS average_work_life_balance",
        "descriptive_factor_band", "descriptive_factor_band NULLS FIRST",
        rate="observed_attrition_rate", attritions="observed_attritions")
    q["attrition_drivers"] = f"WITH {DRIVERS_CTE}\nSELECT * FROM drivers"
    q["top_attrition_lifts"] = (
        f"WITH {DRIVERS_CTE}\nSELECT dimension, category, headcount, attritions, "
        f"{_r('attrition_rate', 4)} AS attrition_rate, {_r('attrition_lift', 2)} AS attrition_lift "
        f"FROM drivers WHERE headcount >= 25 ORDER BY 6 DESC NULLS LAST, headcount DESC, dimension, category")
    q["workforce_summary"] = (
        f"WITH {GOLD_CTE}\nSELECT CAST(count(DISTINCT employee_number) AS BIGINT) AS headcount, "
        f"CAST(sum(attrition_flag) AS BIGINT) AS attritions, CAST(sum(retained_flag) AS BIGINT) AS retained_employees, "
        f"avg(attrition_flag) AS attrition_rate, avg(age) AS average_age, avg(monthly_income) AS average_monthly_income, "
        f"avg(years_at_company) AS average_years_at_company, avg(job_satisfaction) AS average_job_satisfaction, "
        f"avg(work_life_balance) AS average_work_life_balance, "
        f"CAST(count(*) FILTER (WHERE over_time = 'Yes') AS BIGINT) AS overtime_employees FROM gold")
    for key, name in (("department", "department_summary"), ("job_role", "job_role_summary")):
        q[name] = (
            f"WITH {GOLD_CTE}, s AS (SELECT {key}, CAST(count(DISTINCT employee_number) AS BIGINT) AS headcount, "
            f"CAST(sum(attrition_flag) AS BIGINT) AS attritions, avg(attrition_flag) AS attrition_rate, "
            f"avg(monthly_income) AS average_monthly_income, avg(age) AS average_age, "
            f"avg(years_at_company) AS average_years_at_company, avg(job_satisfaction) AS average_job_satisfaction, "
            f"avg(work_life_balance) AS average_work_life_balance, "
            f"avg(environment_satisfaction) AS average_environment_satisfaction, "
            f"CAST(count(*) FILTER (WHERE over_time = 'Yes') AS BIGINT) AS overtime_employees FROM gold GROUP BY {key})\n"
            f"SELECT *, CASE WHEN headcount = 0 THEN NULL ELSE CAST(overtime_employees AS DOUBLE) / headcount END "
            f"AS overtime_rate FROM s")
    load = (f"CAST(count(*) AS BIGINT) AS employee_rows, CAST(count(DISTINCT employee_number) AS BIGINT) "
            f"AS unique_employee_numbers, CAST(count(*) FILTER (WHERE attrition = 'Yes') AS BIGINT) AS attritions")
    tail = f"{_r('avg(age)', 2)} AS average_age, {_r('avg(monthly_income)', 2)} AS average_monthly_income"
    q["load_summary"] = f"WITH {TYPED_CTE}\nSELECT {load}, {tail} FROM typed"
    q["source_reconciliation"] = (
        f"WITH {TYPED_CTE}\nSELECT {load}, CAST(count(*) FILTER (WHERE attrition = 'No') AS BIGINT) "
        f"AS retained_employees, {tail} FROM typed")
    q["employee_bands"] = (f"WITH {GOLD_CTE}\nSELECT employee_number, age, years_at_company, monthly_income, "
                           f"distance_from_home, years_since_last_promotion, age_band, tenure_band, income_band, "
                           f"distance_band, promotion_wait_band FROM gold")
    q["employee_labels"] = (f"WITH {GOLD_CTE}\nSELECT employee_number, attrition_flag, retained_flag, "
                            + ", ".join(t for _, t, _ in hr.LABELS) + " FROM gold")
    q["factor_score"] = (f"WITH {GOLD_CTE}\nSELECT employee_number, " + ", ".join(hr.FACTOR_FLAGS)
                         + ", descriptive_factor_count, descriptive_factor_band, "
                           "descriptive_indicator_is_predictive FROM gold")
    for name, rule in ROW_RULES_SQL.items():
        q[name] = _check(name, f"count(*) FILTER (WHERE {rule})")
    q["dq_unique_key"] = _check("dq_unique_key",
                                "count(*) - count(DISTINCT employee_number) - max(CASE WHEN employee_number IS NULL THEN 1 ELSE 0 END)")
    q["dq_duplicate_rows"] = (
        f"WITH {TYPED_CTE}, d AS (SELECT DISTINCT {', '.join(hr.FIELDS)} FROM typed)\n"
        f"SELECT 'dq_duplicate_rows' AS check_name, CASE WHEN x = 0 THEN 'PASS' ELSE 'FAIL' END AS status, "
        f"x AS failed_rows_or_delta FROM (SELECT CAST((SELECT count(*) FROM typed) - (SELECT count(*) FROM d) "
        f"AS BIGINT) AS x)")
    q["dq_row_count"] = _check("dq_row_count",
                               "abs(count(*) - (SELECT coalesce(sum(declared_rows), 0) FROM extract_files))")
    q["dq_control_total"] = _check(
        "dq_control_total",
        "abs(count(*) FILTER (WHERE attrition = 'Yes') - (SELECT coalesce(sum(declared_leavers), 0) FROM extract_files))")
    q["dq_layer_parity"] = _check("dq_layer_parity", "abs(count(*) - (SELECT count(*) FROM gold))", "typed", GOLD_CTE)
    q["dq_factor_range"] = _check("dq_factor_range",
                                  "count(*) FILTER (WHERE descriptive_factor_count NOT BETWEEN 0 AND 7)", "gold", GOLD_CTE)
    q["dq_non_predictive"] = _check("dq_non_predictive",
                                    "count(*) FILTER (WHERE descriptive_indicator_is_predictive)", "gold", GOLD_CTE)
    q["dq_drivers_not_empty"] = _check("dq_drivers_not_empty",
                                       "CASE WHEN count(*) = 0 THEN 1 ELSE 0 END", "drivers", DRIVERS_CTE)
    q["extract_control_check"] = (
        "WITH landed AS (SELECT file_id, count(*) AS n, count(*) FILTER (WHERE trim(\"Attrition\", ' ') = 'Yes') AS l "
        "FROM employee_extract_rows GROUP BY file_id)\n"
        "SELECT f.file_id, f.file_name, f.unit_id, CAST(f.declared_rows AS INTEGER) AS declared_rows, "
        "CAST(coalesce(n, 0) AS BIGINT) AS actual_rows, CAST(f.declared_leavers AS INTEGER) AS declared_leavers, "
        "CAST(coalesce(l, 0) AS BIGINT) AS actual_leavers, f.declared_rows = coalesce(n, 0) AS rows_match, "
        "f.declared_leavers = coalesce(l, 0) AS leavers_match FROM extract_files f LEFT JOIN landed USING (file_id)")
    q["duplicate_keys"] = (
        f"WITH {TYPED_CTE}, k AS (SELECT * FROM typed WHERE employee_number IS NOT NULL),\n"
        f"v AS (SELECT employee_number, count(*) AS versions FROM (SELECT DISTINCT {', '.join(hr.FIELDS)} FROM k) "
        f"GROUP BY employee_number)\n"
        f"SELECT employee_number, CAST(count(*) AS BIGINT) AS row_count, CAST(max(versions) AS BIGINT) AS version_count, "
        f"CAST(count(DISTINCT file_id) AS BIGINT) AS file_count, CAST(count(DISTINCT unit_id) AS BIGINT) AS unit_count "
        f"FROM k JOIN v USING (employee_number) GROUP BY employee_number HAVING count(*) >= 2")
    q["unit_attrition_summary"] = (
        f"WITH {GOLD_CTE}, c AS (SELECT avg(attrition_flag) AS r FROM gold),\n"
        f"u AS (SELECT unit_id, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT employee_number) AS BIGINT) "
        f"AS headcount, CAST(sum(attrition_flag) AS BIGINT) AS attritions, avg(attrition_flag) AS attrition_rate "
        f"FROM gold GROUP BY unit_id)\n"
        f"SELECT u.unit_id, b.unit_code, b.unit_name, b.country_code, row_count, headcount, attritions, attrition_rate, "
        f"c.r AS company_attrition_rate, CASE WHEN c.r = 0 THEN NULL ELSE attrition_rate / c.r END AS attrition_lift "
        f"FROM u JOIN business_units b ON u.unit_id = b.unit_id, c")
    q["unit_driver_lift"] = (
        f"WITH {GOLD_CTE}, stacked AS ({_dims_union('gold', 'unit_id, ')}),\n"
        f"ur AS (SELECT unit_id, avg(attrition_flag) AS r FROM gold GROUP BY unit_id),\n"
        f"p AS (SELECT unit_id, dimension, category, CAST(count(DISTINCT employee_number) AS BIGINT) AS headcount, "
        f"CAST(sum(attrition_flag) AS BIGINT) AS attritions, avg(attrition_flag) AS attrition_rate FROM stacked "
        f"GROUP BY unit_id, dimension, category)\n"
        f"SELECT p.unit_id, dimension, category, headcount, attritions, attrition_rate, ur.r AS unit_attrition_rate, "
        f"CASE WHEN ur.r = 0 THEN NULL ELSE attrition_rate / ur.r END AS attrition_lift FROM p JOIN ur USING (unit_id)")
    yes = "attrition = 'Yes'"
    no = "attrition = 'No'"
    q["headcount_measures_by_department"] = (
        f"WITH {GOLD_CTE}, m AS (SELECT department, {_measure_counts('true')} AS headcount, "
        f"{_measure_counts(yes)} AS attritions, {_measure_counts(no)} AS retained_employees FROM gold GROUP BY department)\n"
        f"SELECT department, headcount, attritions, retained_employees, CAST(attritions AS DOUBLE) / headcount "
        f"AS attrition_rate, CAST(retained_employees AS DOUBLE) / headcount AS retention_rate FROM m")
    q["low_satisfaction_measures_by_department"] = (
        f"WITH {GOLD_CTE}, m AS (SELECT department, {_measure_counts('true')} AS headcount, "
        f"{_measure_counts('job_satisfaction <= 2')} AS low_satisfaction_employees, "
        f"{_measure_counts(chr(39).join(['descriptive_factor_band = ', '3. Elevated', '']))} AS elevated_employees "
        f"FROM gold GROUP BY department)\n"
        f"SELECT department, headcount, low_satisfaction_employees, CAST(low_satisfaction_employees AS DOUBLE) / headcount "
        f"AS low_satisfaction_rate, elevated_employees, CAST(elevated_employees AS DOUBLE) / headcount AS elevated_rate FROM m")
    avgs = ", ".join(f"avg({c}) AS average_{c}" for c in (
        "age", "monthly_income", "years_at_company", "job_satisfaction", "environment_satisfaction",
        "work_life_balance", "job_involvement", "distance_from_home"))
    q["average_measures_by_job_role"] = (
        f"WITH {GOLD_CTE}\nSELECT job_role, {avgs}, avg(percent_salary_hike) / 100 AS average_salary_hike, "
        f"avg(years_since_last_promotion) AS average_years_since_promotion, "
        f"avg(training_times_last_year) AS average_training_sessions FROM gold GROUP BY job_role")
    ot_rate = lambda cond: (f"(SELECT CAST({_measure_counts(yes + ' AND ' + cond)} AS DOUBLE) / "
                            f"{_measure_counts(cond)} FROM gold)")
    q["overtime_measures_by_overtime"] = (
        f"WITH {GOLD_CTE}, g AS (SELECT over_time, {_measure_counts('true')} AS headcount, "
        f"(SELECT {_measure_counts(chr(39).join(['over_time = ', 'Yes', '']))} FROM gold) AS overtime_employees, "
        f"{_measure_counts(yes)} AS a FROM gold GROUP BY over_time),\n"
        f"o AS (SELECT {ot_rate(chr(39).join(['over_time = ', 'Yes', '']))} AS y, "
        f"{ot_rate(chr(39).join(['over_time = ', 'No', '']))} AS n),\n"
        f"r AS (SELECT over_time, headcount, overtime_employees, CAST(overtime_employees AS DOUBLE) / headcount "
        f"AS overtime_rate, CAST(a AS DOUBLE) / headcount AS attrition_rate, y AS overtime_attrition_rate, "
        f"n AS non_overtime_attrition_rate, CASE WHEN y IS NULL AND n IS NULL THEN NULL "
        f"ELSE coalesce(y, 0) - coalesce(n, 0) END AS overtime_attrition_gap FROM g, o)\n"
        f"SELECT * FROM r WHERE coalesce(headcount, overtime_employees, overtime_rate, attrition_rate, "
        f"overtime_attrition_rate, non_overtime_attrition_rate, overtime_attrition_gap) IS NOT NULL")
    for name, key in (("v_rate_by_department", "department"), ("v_rate_by_role", "job_role"),
                      ("v_rate_by_overtime", "over_time"), ("v_rate_by_travel", "business_travel"),
                      ("v_rate_by_age_band", "age_band"), ("v_rate_by_income_band", "income_band"),
                      ("v_rate_by_promotion_wait", "promotion_wait_band"),
                      ("v_rate_by_job_satisfaction", "job_satisfaction_label"),
                      ("v_rate_by_work_life_balance", "work_life_balance_label"),
                      ("v_rate_by_environment", "environment_satisfaction_label"),
                      ("v_age_tenure_matrix", "age_band, tenure_band"),
                      ("v_role_overtime_matrix", "job_role, over_time")):
        q[name] = _rate_by(key)
    for name, key in (("v_headcount_by_department", "department"), ("v_headcount_by_role", "job_role"),
                      ("v_department_role_matrix", "department, job_role"),
                      ("v_retained_against_left", "attrition")):
        q[name] = (f"WITH {GOLD_CTE}\nSELECT {key}, {_measure_counts('employee_number IS NOT NULL')} AS headcount "
                   f"FROM gold GROUP BY {key} HAVING count(employee_number) > 0")
    for name, key in (("v_income_by_role", "job_role"), ("v_income_by_level", "job_level"),
                      ("v_role_level_matrix", "job_role, job_level")):
        q[name] = (f"WITH {GOLD_CTE}\nSELECT {key}, avg(monthly_income) AS average_monthly_income "
                   f"FROM gold GROUP BY {key} HAVING count(monthly_income) > 0")
    q["v_overview_cards"] = (
        f"WITH {GOLD_CTE}\nSELECT {_measure_counts('true')} AS headcount, {_measure_counts(yes)} AS attritions, "
        f"CAST({_measure_counts(yes)} AS DOUBLE) / {_measure_counts('true')} AS attrition_rate, "
        f"avg(age) AS average_age, avg(years_at_company) AS average_years_at_company FROM gold")
    q["v_key_results"] = (
        f"WITH {GOLD_CTE}\nSELECT {_measure_counts('true')} AS headcount, {_measure_counts(yes)} AS attritions, "
        f"CAST({_measure_counts(yes)} AS DOUBLE) / {_measure_counts('true')} AS attrition_rate, "
        f"CAST({_measure_counts(no)} AS DOUBLE) / {_measure_counts('true')} AS retention_rate, "
        f"avg(monthly_income) AS average_monthly_income, avg(job_satisfaction) AS average_job_satisfaction, "
        f"avg(work_life_balance) AS average_work_life_balance, avg(years_at_company) AS average_years_at_company, "
        f"avg(training_times_last_year) AS average_training_sessions, "
        f"avg(percent_salary_hike) / 100 AS average_salary_hike FROM gold")
    q["v_overtime_cards"] = (
        f"WITH {GOLD_CTE}, o AS (SELECT CAST({_measure_counts(yes)} AS DOUBLE) / {_measure_counts('true')} AS r, "
        f"{ot_rate(chr(39).join(['over_time = ', 'Yes', '']))} AS y, {ot_rate(chr(39).join(['over_time = ', 'No', '']))} AS n "
        f"FROM gold)\nSELECT r AS attrition_rate, y AS overtime_attrition_rate, n AS non_overtime_attrition_rate, "
        f"CASE WHEN y IS NULL AND n IS NULL THEN NULL ELSE coalesce(y, 0) - coalesce(n, 0) END "
        f"AS overtime_attrition_gap FROM o")
    q["driver_table_measures"] = (
        f"WITH {DRIVERS_CTE}\nSELECT dimension, CAST(sum(headcount) AS BIGINT) AS driver_headcount, "
        f"CAST(sum(attritions) AS BIGINT) AS driver_attritions, CASE WHEN sum(headcount) = 0 THEN NULL "
        f"ELSE CAST(sum(attritions) AS DOUBLE) / sum(headcount) END AS driver_attrition_rate, "
        f"avg(attrition_lift) AS driver_attrition_lift FROM drivers GROUP BY dimension")
    q["v_driver_lift"] = (f"WITH {DRIVERS_CTE}\nSELECT dimension, category, avg(attrition_lift) AS driver_attrition_lift "
                          f"FROM drivers WHERE headcount >= 25 GROUP BY dimension, category "
                          f"HAVING avg(attrition_lift) IS NOT NULL")
    sel = " AND ".join(f"({lst} IS NULL OR coalesce(list_contains({lst}, g.{col}), false))"
                       for lst, col in (("departments", "department"), ("job_roles", "job_role"),
                                        ("genders", "gender"), ("age_bands", "age_band")))
    q["saved_view_measures"] = (
        f"WITH {GOLD_CTE}, m AS (SELECT v.view_id, {_measure_counts('g.employee_number IS NOT NULL')} AS headcount, "
        f"{_measure_counts('g.' + yes)} AS attritions, avg(g.monthly_income) AS average_monthly_income "
        f"FROM report_views v JOIN gold g ON {sel} GROUP BY v.view_id)\n"
        f"SELECT v.view_id, v.view_name, m.headcount, m.attritions, CAST(m.attritions AS DOUBLE) / m.headcount "
        f"AS attrition_rate, m.average_monthly_income FROM report_views v LEFT JOIN m USING (view_id)")
    q["current_employees_upsert"] = (
        f"WITH {TYPED_CTE}, t AS (SELECT typed.*, f.file_name AS source_file, f.delivered_at FROM typed "
        f"JOIN extract_files f USING (file_id) WHERE employee_number IS NOT NULL),\n"
        f"r AS (SELECT *, row_number() OVER (PARTITION BY employee_number ORDER BY delivered_at DESC, file_id DESC, "
        f"line_number DESC) AS rn FROM t)\n"
        f"SELECT {', '.join(hr.FIELDS)}, file_id, unit_id, line_number, source_file, delivered_at FROM r WHERE rn = 1")
    return q
