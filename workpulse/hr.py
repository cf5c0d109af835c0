"""HR rules as data: source layout, domains, bands, labels, factors, dimensions.

Generic operators in :mod:`workpulse.functions` and :mod:`workpulse.operators`
know nothing about HR; this module supplies the business vocabulary they run
with.  Labels are data and must match exactly: ranges use an en dash (U+2013)
and the ``N. `` prefix gives the sort order of each category.
"""

from __future__ import annotations

# The 35 source fields of an extract file, as the file headers name them, in file order.
SOURCE_FIELDS = (
    "Age", "Attrition", "BusinessTravel", "DailyRate", "Department", "DistanceFromHome",
    "Education", "EducationField", "EmployeeCount", "EmployeeNumber",
    "EnvironmentSatisfaction", "Gender", "HourlyRate", "JobInvolvement", "JobLevel",
    "JobRole", "JobSatisfaction", "MaritalStatus", "MonthlyIncome", "MonthlyRate",
    "NumCompaniesWorked", "Over18", "OverTime", "PercentSalaryHike", "PerformanceRating",
    "RelationshipSatisfaction", "StandardHours", "StockOptionLevel", "TotalWorkingYears",
    "TrainingTimesLastYear", "WorkLifeBalance", "YearsAtCompany", "YearsInCurrentRole",
    "YearsSinceLastPromotion", "YearsWithCurrManager",
)

# The same 35 fields after name normalisation, in the typed layer's column order.
FIELDS = (
    "age", "attrition", "business_travel", "daily_rate", "department", "distance_from_home",
    "education", "education_field", "employee_count", "employee_number",
    "environment_satisfaction", "gender", "hourly_rate", "job_involvement", "job_level",
    "job_role", "job_satisfaction", "marital_status", "monthly_income", "monthly_rate",
    "num_companies_worked", "over18", "over_time", "percent_salary_hike", "performance_rating",
    "relationship_satisfaction", "standard_hours", "stock_option_level", "total_working_years",
    "training_times_last_year", "work_life_balance", "years_at_company", "years_in_current_role",
    "years_since_last_promotion", "years_with_curr_manager",
)

# Fields kept as text in the typed layer; every other field becomes a 32-bit integer.
TEXT_FIELDS = (
    "attrition", "business_travel", "department", "education_field", "gender", "job_role",
    "marital_status", "over18", "over_time",
)
INT_FIELDS = tuple(f for f in FIELDS if f not in TEXT_FIELDS)

# Position columns carried by every landed line, and the two lineage columns added on landing.
LINE_KEYS = ("file_id", "unit_id", "line_number")
LINEAGE = ("source_file", "loaded_at")

KEY = "employee_number"

# Fields that must never be NULL in the typed layer.
REQUIRED_FIELDS = (
    "employee_number", "age", "attrition", "department", "job_role", "business_travel",
    "over_time", "monthly_income", "job_satisfaction", "environment_satisfaction",
    "work_life_balance", "years_at_company",
)

# Survey scales checked against 1..4.
SURVEY_FIELDS = (
    "environment_satisfaction", "job_involvement", "job_satisfaction",
    "relationship_satisfaction", "work_life_balance",
)

# Fields that may not be negative.
NON_NEGATIVE_FIELDS = (
    "age", "distance_from_home", "monthly_income", "total_working_years", "years_at_company",
    "years_in_current_role", "years_since_last_promotion", "years_with_curr_manager",
)

# Durations that may not exceed company tenure.
WITHIN_TENURE_FIELDS = (
    "years_in_current_role", "years_since_last_promotion", "years_with_curr_manager",
)

# Documented constants: employee_count is 1, over18 is 'Y', standard_hours is 80.
CONSTANT_FIELDS = (("employee_count", 1), ("over18", "Y"), ("standard_hours", 80))

YES, NO = "Yes", "No"

# Bands: (comparison, bound, label) rules, first match wins; NULL and anything
# beyond the rules take the last label.
AGE_BANDS = (
    ("<", 25, "1. Under 25"), ("<=", 34, "2. 25–34"), ("<=", 44, "3. 35–44"),
    ("<=", 54, "4. 45–54"), (None, None, "5. 55+"),
)
TENURE_BANDS = (
    ("<", 1, "1. Under 1 year"), ("<=", 2, "2. 1–2 years"), ("<=", 5, "3. 3–5 years"),
    ("<=", 10, "4. 6–10 years"), (None, None, "5. 11+ years"),
)
INCOME_BANDS = (
    ("<", 3000, "1. Under 3,000"), ("<", 5000, "2. 3,000–4,999"),
    ("<", 10000, "3. 5,000–9,999"), (None, None, "4. 10,000+"),
)
DISTANCE_BANDS = (
    ("<=", 5, "1. 1–5"), ("<=", 10, "2. 6–10"), ("<=", 20, "3. 11–20"), (None, None, "4. 21+"),
)
# Negative waits fall into the second band, as in the source rules.
PROMOTION_WAIT_BANDS = (
    ("=", 0, "1. Less than 1 year"), ("<=", 2, "2. 1–2 years"), ("<=", 5, "3. 3–5 years"),
    (None, None, "4. 6+ years"),
)
FACTOR_BANDS = (
    ("<=", 2, "1. Low"), ("<=", 4, "2. Moderate"), (None, None, "3. Elevated"),
)
ELEVATED_BAND = "3. Elevated"

# (source column, band column, rules)
BANDS = (
    ("age", "age_band", AGE_BANDS),
    ("years_at_company", "tenure_band", TENURE_BANDS),
    ("monthly_income", "income_band", INCOME_BANDS),
    ("distance_from_home", "distance_band", DISTANCE_BANDS),
    ("years_since_last_promotion", "promotion_wait_band", PROMOTION_WAIT_BANDS),
)

# Labels: code -> label; any other code and NULL give NULL.
EDUCATION_LABELS = {1: "1. Below College", 2: "2. College", 3: "3. Bachelor", 4: "4. Master", 5: "5. Doctor"}
FOUR_LEVEL_LABELS = {1: "1. Low", 2: "2. Medium", 3: "3. High", 4: "4. Very High"}
WORK_LIFE_LABELS = {1: "1. Poor", 2: "2. Fair", 3: "3. Good", 4: "4. Excellent"}
PERFORMANCE_LABELS = {3: "3. Excellent", 4: "4. Outstanding"}

# (source column, label column, mapping)
LABELS = (
    ("education", "education_label", EDUCATION_LABELS),
    ("environment_satisfaction", "environment_satisfaction_label", FOUR_LEVEL_LABELS),
    ("job_involvement", "job_involvement_label", FOUR_LEVEL_LABELS),
    ("job_satisfaction", "job_satisfaction_label", FOUR_LEVEL_LABELS),
    ("relationship_satisfaction", "relationship_satisfaction_label", FOUR_LEVEL_LABELS),
    ("work_life_balance", "work_life_balance_label", WORK_LIFE_LABELS),
    ("performance_rating", "performance_rating_label", PERFORMANCE_LABELS),
)

# Descriptive factors: (flag column, source column, comparison, value).
FACTORS = (
    ("factor_overtime", "over_time", "=", YES),
    ("factor_frequent_travel", "business_travel", "=", "Travel_Frequently"),
    ("factor_low_job_satisfaction", "job_satisfaction", "<=", 2),
    ("factor_poor_work_life_balance", "work_life_balance", "<=", 2),
    ("factor_low_environment_satisfaction", "environment_satisfaction", "<=", 2),
    ("factor_no_stock_options", "stock_option_level", "=", 0),
    ("factor_long_commute", "distance_from_home", ">", 10),
)
FACTOR_FLAGS = tuple(f[0] for f in FACTORS)

# The fifteen attrition-driver dimensions: (dimension name, column).
DIMENSIONS = (
    ("Department", "department"),
    ("Job Role", "job_role"),
    ("Overtime", "over_time"),
    ("Business Travel", "business_travel"),
    ("Age Band", "age_band"),
    ("Tenure Band", "tenure_band"),
    ("Income Band", "income_band"),
    ("Job Satisfaction", "job_satisfaction_label"),
    ("Work-Life Balance", "work_life_balance_label"),
    ("Environment Satisfaction", "environment_satisfaction_label"),
    ("Stock Option Level", "stock_option_level"),
    ("Distance Band", "distance_band"),
    ("Marital Status", "marital_status"),
    ("Gender", "gender"),
    ("Descriptive Factor Band", "descriptive_factor_band"),
)

# Gold adds these columns to the typed layer, in this order.
GOLD_FEATURES = (
    "attrition_flag", "retained_flag", "age_band", "tenure_band", "income_band",
    "distance_band", "education_label", "environment_satisfaction_label",
    "job_involvement_label", "job_satisfaction_label", "relationship_satisfaction_label",
    "work_life_balance_label", "performance_rating_label", "promotion_wait_band",
) + FACTOR_FLAGS + (
    "descriptive_factor_count", "descriptive_factor_band", "descriptive_indicator_is_predictive",
)

# Columns left out of the employee export: constants and lineage.
EXPORT_DROPPED = ("employee_count", "over18", "standard_hours", "source_file", "loaded_at")

# Smallest segment worth ranking by lift.
MIN_SEGMENT_SIZE = 25
