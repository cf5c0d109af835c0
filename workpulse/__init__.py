"""workpulse: workforce attrition analytics as Spark DataFrame jobs.

Raw HR extract lines are landed (raw layer), typed (typed layer) and enriched
with bands, labels and a descriptive factor score (Gold layer).  On top of the
Gold rows the package compares attrition across segments, evaluates reusable
measures under any grouping or slicer, checks data quality and exports
report-ready tables.  Every operator is a DataFrame -> DataFrame function;
only sinks and gates run Spark actions.
"""

__version__ = "0.1.0"
