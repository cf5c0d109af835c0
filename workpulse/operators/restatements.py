"""How each delivered file changed the reported workforce."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workpulse import hr
from workpulse.operators.aggregates import row_hashes


def restatements(typed: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file: employees new and changed in it, and the workforce known once it had arrived.

    Files count in order of delivery, then of file_id.  An employee's record after
    a file is their last line in the latest file that has them.  Each file thus
    replaces one record by another, and the figures are running totals of these
    changes: all files are handled in one pass, and the only window over files has
    one row for each.
    """
    states = {"_row1": F.col("_row1"), "_row2": F.col("_row2"), "left": (F.col("attrition").eqNullSafe(hr.YES)).cast("int"),
              "income": F.col("monthly_income")}
    hashed = typed.where(F.col(hr.KEY).isNotNull()).withColumns({f"_row{i}": h for i, h in enumerate(row_hashes(hr.FIELDS), 1)})
    versions = hashed.groupBy(hr.KEY, "file_id").agg(*[F.max_by(c, "line_number").alias(n) for n, c in states.items()])
    delivered = versions.join(files.select("file_id", "delivered_at"), "file_id")
    arrival = Window.partitionBy(hr.KEY).orderBy("delivered_at", "file_id")
    before = {n: F.lag(n).over(arrival) for n in states}
    same = F.col("_row1").eqNullSafe(before["_row1"]) & F.col("_row2").eqNullSafe(before["_row2"])
    known = F.col("was_left").isNotNull()
    zero = F.lit(0).cast("long")
    changes = delivered.withColumns({"same": same, "was_left": before["left"], "was_income": before["income"]}).groupBy("file_id").agg(
        F.count_if(~known).alias("new_employees"), F.count_if(known & ~F.col("same")).alias("changed_employees"),
        F.sum(F.col("left") - F.coalesce("was_left", F.lit(0))).alias("left"),
        F.sum(F.coalesce(F.col("income").cast("long"), zero) - F.coalesce(F.col("was_income").cast("long"), zero)).alias("income"),
        F.sum(F.col("income").isNotNull().cast("int") - F.col("was_income").isNotNull().cast("int")).alias("incomes"))
    so_far = Window.orderBy("delivered_at", "file_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c: F.sum(F.coalesce(F.col(c), zero)).over(so_far)
    told = files.select("file_id", "delivered_at").join(changes, "file_id", "left").select(
        "file_id", "delivered_at", F.coalesce("new_employees", zero).alias("new_employees"),
        F.coalesce("changed_employees", zero).alias("changed_employees"),
        total("new_employees").alias("headcount"), total("left").alias("attritions"), total("income").alias("_income"), total("incomes").alias("_incomes"))
    return told.select("file_id", "delivered_at", "new_employees", "changed_employees", "headcount", "attritions",
                       F.try_divide(F.col("attritions").cast("double"), F.col("headcount")).alias("attrition_rate"),
                       F.try_divide(F.col("_income").cast("double"), F.col("_incomes")).alias("average_monthly_income"))
