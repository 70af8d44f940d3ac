"""Dashboard charts that measure a numeric field: sums, averages and extremes, with series and top-N."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from issuelake.constants import NULL_GROUP, OTHER_GROUP
from issuelake.plans.daily import RUNS
from issuelake.plans.store import Landing

KEY = ["instance_id", "issue_id"]


@dataclass(frozen=True)
class MeasureChart:
    """``x``, ``series`` and ``measure`` name an issue column or a custom field; ``bucket`` cuts a time axis, such as to months."""

    name: str
    x: str
    measure: str
    agg: str
    projects: str | Sequence[str] = "enabled"
    instance_id: int | None = None
    series: str | None = None
    bucket: str | None = None
    limit: int | None = None


DASHBOARD = (
    MeasureChart("effort", "created_at", "time_spent_sec", "sum", bucket="month"),
    MeasureChart("points", "customfield_10010", "customfield_10011", "avg", instance_id=1, series="status_category", limit=3),
    MeasureChart("largest", "assignee_user_key", "customfield_12001", "max", instance_id=3, limit=5),
)


def check_chart(chart: MeasureChart, issues: DataFrame, catalog: DataFrame) -> None:
    """Raises ``ValueError`` for a chart without projects, or with a measure that isn't a number."""
    if not chart.projects:
        raise ValueError(f"{chart.name}: name the projects, or 'enabled'")
    if chart.agg not in ("sum", "avg", "min", "max"):
        raise ValueError(f"{chart.name}: unknown measure {chart.agg}")
    if chart.measure in issues.columns:
        numeric = isinstance(issues.schema[chart.measure].dataType, T.NumericType)
    else:
        here = catalog.where(F.col("field_id") == chart.measure)
        if chart.instance_id is not None:
            here = here.where(F.col("instance_id") == chart.instance_id)
        numeric = {r[0] for r in here.select("value_kind").distinct().collect()} == {"NUM"}
    if not numeric:
        raise ValueError(f"{chart.name}: {chart.measure} is not a numeric field")


def measure_chart(chart: MeasureChart, issues: DataFrame, values: DataFrame) -> DataFrame:
    """``chart``, ``x``, ``series`` and ``y``.

    An issue with several values of the axis field counts with each.  Values beyond the limit are measured
    anew as one group, in which an issue counts once.
    """
    if chart.instance_id is not None:
        issues = issues.where(F.col("instance_id") == chart.instance_id)
    if chart.projects != "enabled":
        issues = issues.where(F.col("project_id").isin(*chart.projects))

    def axis(rows: DataFrame, ref: str | None, name: str) -> DataFrame:
        if ref is None:
            return rows.withColumn(name, F.lit("all"))
        if ref in issues.columns:
            value = F.date_format(F.date_trunc(chart.bucket, ref), "yyyy-MM-dd") if chart.bucket and name == "x" else F.col(ref)
            own = issues.select(*KEY, value.cast("string").alias(name))
        else:
            own = values.where((F.col("field_id") == ref) & F.col("val_str").isNotNull()).select(*KEY, F.col("val_str").alias(name)).distinct()
        return rows.join(own, KEY, "left").withColumn(name, F.coalesce(name, F.lit(NULL_GROUP)))

    if chart.measure in issues.columns:
        measured = issues.select(*KEY, F.col(chart.measure).alias("m"))
    else:
        measured = values.where(F.col("field_id") == chart.measure).select(*KEY, F.col("val_num").alias("m"))
    y = getattr(F, chart.agg)("m").cast("double").alias("y")
    rows = axis(axis(issues.select(*KEY), chart.x, "x"), chart.series, "series")
    if chart.limit is not None:
        top = rows.select(*KEY, "x").distinct().join(measured, KEY, "left").groupBy("x").agg(y)
        top = top.orderBy(F.col("y").desc_nulls_last(), "x").limit(chart.limit).select("x", F.lit(True).alias("top"))
        rows = rows.join(F.broadcast(top), "x", "left").withColumn("x", F.when(F.col("top"), F.col("x")).otherwise(OTHER_GROUP))
        rows = rows.select(*KEY, "x", "series").distinct()
    return rows.join(measured, KEY, "left").groupBy(F.lit(chart.name).alias("chart"), "x", "series").agg(y)


def dashboard_measures(spark: SparkSession, root: str, charts: Sequence[MeasureChart] = DASHBOARD) -> DataFrame:
    """All charts of a dashboard over the undeleted issues of enabled projects."""
    land = Landing(spark, root)
    issues = land.backfill.chart_issues(RUNS[0])
    for chart in charts:
        check_chart(chart, issues, land.catalog)
    out = None
    for chart in charts:
        part = measure_chart(chart, issues, land.backfill.values)
        out = part if out is None else out.unionByName(part)
    return out
