"""A dashboard chart spec answered as one chain of chart operators.

A spec names its projects (a non-empty list, or ``"enabled"`` for every
enabled project of ``instance_id``), filters, an axis ``x`` and optional
``series`` (each a fixed column, kind ``system``, or an EAV field, kind
``field``), an aggregate ``y`` and a top-N ``limit``.  It is validated before
anything runs.  This is a chain of DataFrame calls, not a query compiler.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuelake.constants import MAX_CHART_LIMIT
from issuelake.operators.charts import AGGS, chart_top_n, custom_axis, filter_issues, _group
from issuelake.operators.issues import ISSUE_COLUMNS

KEY = ["instance_id", "issue_id"]
SYSTEM_REFS = set(ISSUE_COLUMNS) | {"status_category", "first_done_at"}


class ChartSpecError(ValueError):
    """A chart spec that cannot be answered."""


def validate_spec(spec: dict, field_kinds: dict) -> None:
    """Check projects, field references and the aggregate against value kinds.

    ``field_kinds`` maps each referenced EAV field id to its value kind in the
    spec's instance (absent when the field is not catalogued).
    """
    projects = spec.get("projects")
    if not projects:
        raise ChartSpecError("a chart needs a non-empty project list")
    refs = [spec["x"]] + ([spec["series"]] if spec.get("series") else [])
    refs += [{"kind": f.kind, "ref": f.ref} for f in spec.get("filters", [])]
    for r in refs:
        if r["kind"] == "system" and r["ref"] not in SYSTEM_REFS:
            raise ChartSpecError(f"unknown issue column {r['ref']!r}")
        if r["kind"] == "field" and r["ref"] not in field_kinds:
            raise ChartSpecError(f"field {r['ref']!r} is not catalogued")
    y = spec.get("y", {"agg": "count"})
    if y["agg"] not in AGGS:
        raise ChartSpecError(f"unknown aggregate {y['agg']!r}")
    if y["agg"] in ("sum", "avg"):
        if field_kinds.get(y.get("field")) != "NUM":
            raise ChartSpecError(f"{y['agg']} needs a NUM field")
    limit = spec.get("limit", 100)
    if not 1 <= limit <= MAX_CHART_LIMIT:
        raise ChartSpecError(f"limit must be within 1..{MAX_CHART_LIMIT}")


def run_chart_spec(land, spec: dict, now) -> DataFrame:
    """Validate and answer a count chart spec: filters, axis, series, top-N with remainder."""
    inst = spec["instance_id"]
    refs = [r["ref"] for r in [spec["x"], spec.get("series") or {"kind": "system", "ref": ""}] if r["kind"] == "field"]
    refs += [f.ref for f in spec.get("filters", []) if f.kind == "field"]
    y = spec.get("y", {"agg": "count"})
    if y.get("field"):
        refs.append(y["field"])
    kinds = {}
    if refs:
        rows = land.catalog.filter((F.col("instance_id") == inst) & F.col("field_id").isin(*refs)).select(
            "field_id", "value_kind"
        ).collect()
        kinds = {r[0]: r[1] for r in rows}
    projects = spec["projects"]
    if projects == "enabled":
        projects_df = land.enabled_projects.filter(F.col("instance_id") == inst)
        if projects_df.limit(1).count() == 0:
            raise ChartSpecError("a chart needs a non-empty project list")
    else:
        projects_df = land.spark.createDataFrame([(inst, p) for p in projects], "instance_id INT, project_id STRING")
    validate_spec(spec, kinds)
    if y["agg"] != "count":
        raise ChartSpecError("this runner answers count charts; use chart_measure for other aggregates")
    t = land.backfill
    issues = t.chart_issues(now).join(F.broadcast(projects_df), ["instance_id", "project_id"], "left_semi")
    issues = filter_issues(issues, t.values, spec.get("filters", []))
    x = spec["x"]
    if x["kind"] == "field":
        rows = custom_axis(issues, t.values, x["ref"], inst)
    else:
        rows = issues.withColumn("x", _group(x["ref"]))
    keys = ["x"]
    s = spec.get("series")
    if s:
        if s["kind"] == "field":
            sv = t.values.filter((F.col("field_id") == s["ref"]) & F.col("val_str").isNotNull()).select(
                *KEY, F.col("val_str").alias("_s")
            ).distinct()
            rows = rows.join(sv, KEY, "left").withColumn("series", _group("_s"))
        else:
            rows = rows.withColumn("series", _group(s["ref"]))
        keys.append("series")
    chart = rows.groupBy(*keys).agg(F.count_distinct(*KEY).alias("y"))
    return chart_top_n(chart, "count", spec.get("limit", 100))
