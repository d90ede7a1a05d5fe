"""Survival analysis of web pages using the Kaplan-Meier (1958) product-limit estimator."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lag, product, when

from capturelake.functions.times import utc_year
from capturelake.operators.histories import vanished_pages
from capturelake.operators.selection import has_time, is_success

_YEAR_MICROS = 365 * 86_400 * 1_000_000


def survival_by_cohort(captures: DataFrame) -> DataFrame:
    """Estimate the share of pages that survive each year of age, grouped by year of first successful capture.

    A page counts as ``died`` when it disappears permanently. All other pages are right-censored at their last capture:
    they count as at risk only for as long as they were observed.
    """
    observed = (
        captures.filter(has_time() & (col("statuscode") > 0))
        .groupBy("urlkey")
        .agg(
            F.min(when(is_success(), col("captured_at"))).alias("born"),
            F.max("captured_at").alias("last_seen"),
        )
    )
    lifetimes = observed.filter("born IS NOT NULL").join(
        vanished_pages(captures), "urlkey", "left"
    )
    age = f"int((unix_micros(coalesce(gone_since, last_seen)) - unix_micros(born)) DIV {_YEAR_MICROS}) AS age"
    event_counts = lifetimes.groupBy(utc_year("born").alias("cohort"), expr(age)).agg(
        count("gone_since").alias("died"),
        count_if(isnull("gone_since")).alias("censored"),
    )
    # From here on there is one row per cohort and age, regardless of the number of pages.
    window = Window.partitionBy("cohort").orderBy("age")
    at_risk = F.sum(col("died") + col("censored")).over(
        window.rowsBetween(0, Window.unboundedFollowing)
    )
    intervals = event_counts.withColumns(
        {"at_risk": at_risk, "after": lag("age", default=-1).over(window)}
    )
    life_table = intervals.withColumn(
        "age_years", expr("explode(sequence(after + 1, age))")
    ).selectExpr(
        "cohort",
        "age_years",
        "at_risk",
        *(f"if(age_years = age, {name}, 0) AS {name}" for name in ("died", "censored")),
    )
    survival = product(1 - col("died") / col("at_risk")).over(
        Window.partitionBy("cohort").orderBy("age_years")
    )
    return life_table.withColumn("survival", survival)
