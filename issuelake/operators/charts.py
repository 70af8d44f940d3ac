"""Dashboard chart operators: filters, axes, measures, top-N, drill-down and past-state charts.

Rules shared by every chart: deleted issues are excluded by the caller, a
non-empty project list is required, ``count`` means distinct issues, and a
missing axis value forms the ``__NULL__`` group.  Filters are ANDed; on a
custom (EAV) field a positive operator matches if any value matches and never
multiplies rows, ``is_null`` means no non-null value and ``not_in`` keeps
issues without a value.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field as _field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from issuelake.constants import (
    FIXED_FIELDS, MAX_ASOF_DAYS, MAX_CHART_LIMIT, NULL_GROUP, OTHER_GROUP, STORAGE_ZONE, TRACKED_FIXED_FIELDS,
)
from issuelake.functions import parse_zone_minutes
from issuelake.operators.history import sentinel
from issuelake.session import materialize

KEY = ["instance_id", "issue_id"]
POSITIVE_OPS = ("eq", "in", "between", "gt", "gte", "lt", "lte", "contains", "is_not_null")
ALL_OPS = POSITIVE_OPS + ("not_in", "is_null")
#: A drill-down page that ends within so many rows is cut from the first rows of each partition.
NEAR_ROWS = 10_000
COLUMN_FIELD = {spec[0]: fid for fid, spec in FIXED_FIELDS.items()}


@dataclass(frozen=True)
class Filter:
    """One chart filter: ``ref`` is an issue column (kind ``system``) or a field id (kind ``field``)."""

    ref: str
    op: str
    values: tuple = ()
    kind: str = "system"
    value_kind: str | None = None

    def __post_init__(self):
        if self.op not in ALL_OPS:
            raise ValueError(f"unknown filter operator {self.op!r}")
        if self.kind not in ("system", "field"):
            raise ValueError(f"unknown field reference kind {self.kind!r}")


def _lit_for(value, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, T.TimestampNTZType) and isinstance(value, (_dt.date, _dt.datetime)):
        return F.lit(value).cast("timestamp_ntz")
    return F.lit(value)


def _predicate(c: F.Column, dtype: T.DataType, op: str, values) -> F.Column:
    vals = list(values)
    if op == "eq":
        return c == _lit_for(vals[0], dtype)
    if op == "in":
        return c.isin(*[_lit_for(v, dtype) for v in vals])
    if op == "not_in":
        return c.isNull() | ~c.isin(*[_lit_for(v, dtype) for v in vals])
    if op == "between":
        lo, hi = vals
        if isinstance(dtype, T.TimestampNTZType) and type(hi) is _dt.date:
            return (c >= _lit_for(lo, dtype)) & (c < _lit_for(hi + _dt.timedelta(days=1), dtype))
        return (c >= _lit_for(lo, dtype)) & (c <= _lit_for(hi, dtype))
    if op == "gt":
        return c > _lit_for(vals[0], dtype)
    if op == "gte":
        return c >= _lit_for(vals[0], dtype)
    if op == "lt":
        return c < _lit_for(vals[0], dtype)
    if op == "lte":
        return c <= _lit_for(vals[0], dtype)
    if op == "contains":
        return F.instr(c, F.lit(vals[0])) > 0
    if op == "is_null":
        return c.isNull()
    if op == "is_not_null":
        return c.isNotNull()
    raise ValueError(op)


def _value_column(f: Filter) -> tuple[str, T.DataType]:
    kind = f.value_kind
    if kind is None and f.values:
        v = f.values[0]
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            kind = "NUM"
        elif isinstance(v, (_dt.date, _dt.datetime)):
            kind = "DATE"
    if kind == "NUM":
        return "val_num", T.DoubleType()
    if kind == "DATE":
        return "val_date", T.TimestampNTZType()
    return "val_str", T.StringType()


def filter_issues(issues: DataFrame, values: DataFrame, filters) -> DataFrame:
    """Issues satisfying every filter; EAV filters are semi or anti joins, so rows never repeat."""
    out = issues
    for f in filters:
        if f.kind == "system":
            out = out.filter(_predicate(F.col(f.ref), issues.schema[f.ref].dataType, f.op, f.values))
            continue
        col, dtype = _value_column(f)
        fv = values.filter(F.col("field_id") == f.ref)
        if f.op in POSITIVE_OPS:
            hits = fv.filter(_predicate(F.col(col), dtype, f.op, f.values)).select(*KEY)
            out = out.join(hits, KEY, "left_semi")
        elif f.op == "not_in":
            hits = fv.filter(F.col(col).isin(*[_lit_for(v, dtype) for v in f.values])).select(*KEY)
            out = out.join(hits, KEY, "left_anti")
        else:
            hits = fv.filter(F.col(col).isNotNull()).select(*KEY)
            out = out.join(hits, KEY, "left_anti")
    return out


def _group(c) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(NULL_GROUP))


def chart_by_column(issues: DataFrame, x: str, series: str | None = None) -> DataFrame:
    """Distinct issues by one or two fixed columns, across instances, with no join."""
    keys = [_group(x).alias("x")] + ([_group(series).alias("series")] if series else [])
    return issues.groupBy(*keys).agg(F.count_distinct(*KEY).alias("y"))


def custom_axis(issues: DataFrame, values: DataFrame, field_id: str, instance_id: int | None = None) -> DataFrame:
    """Issue rows paired with each distinct non-NULL text of one EAV field, or ``__NULL__``.

    Values are filtered before the left join, so an issue without a value is
    kept once and a multi-valued issue appears once per distinct value.
    """
    fv = values.filter((F.col("field_id") == field_id) & F.col("val_str").isNotNull())
    if instance_id is not None:
        fv = fv.filter(F.col("instance_id") == instance_id)
    fv = fv.select(*KEY, F.col("val_str").alias("_axis")).distinct()
    return issues.join(fv, KEY, "left").withColumn("x", _group("_axis")).drop("_axis")


def chart_by_custom_field(issues: DataFrame, values: DataFrame, field_id: str, series: str | None = None) -> DataFrame:
    """Distinct issues by the values of one custom field; issues without a value count in ``__NULL__``."""
    rows = custom_axis(issues, values, field_id)
    keys = ["x"] + ([_group(series).alias("series")] if series else [])
    return rows.groupBy(*keys).agg(F.count_distinct(*KEY).alias("y"))


def chart_by_unified_field(
    issues: DataFrame, values: DataFrame, unified_members: DataFrame, value_map: DataFrame, unified_id: int
) -> DataFrame:
    """Distinct issues across instances by a unified field, raw values mapped to canonical ones."""
    members = unified_members.filter(F.col("unified_id") == unified_id).select("instance_id", "field_id").distinct()
    iss = issues.join(F.broadcast(members.select("instance_id").distinct()), "instance_id", "left_semi")
    aliases = value_map.filter(F.col("unified_id") == unified_id).select(
        "instance_id", "field_id", F.col("raw_value").alias("val_str"), "canonical_value"
    ).dropDuplicates(["instance_id", "field_id", "val_str"])
    fv = (
        values.filter(F.col("val_str").isNotNull())
        .join(F.broadcast(members), ["instance_id", "field_id"], "left_semi")
        .join(aliases, ["instance_id", "field_id", "val_str"], "left")
        .select(*KEY, F.coalesce("canonical_value", "val_str").alias("_axis"))
        .distinct()
    )
    return (
        iss.join(fv, KEY, "left")
        .groupBy(_group("_axis").alias("x"))
        .agg(F.count_distinct(*KEY).alias("y"))
    )


AGGS = ("count", "count_rows", "sum", "avg", "min", "max", "count_distinct")


def chart_measure(issues: DataFrame, values: DataFrame, keys: list[str], measure_field: str, aggs=AGGS) -> DataFrame:
    """Aggregate a numeric custom field per chart key: counts, sum, average, minimum, maximum.

    ``count`` is distinct issues; ``count_rows`` issue rows joined to measure
    values (an issue without a value counts one row); the others are over
    non-NULL measure values.
    """
    mv = values.filter(F.col("field_id") == measure_field).select(*KEY, F.col("val_num").alias("_m"))
    rows = issues.join(mv, KEY, "left")
    exprs = {
        "count": F.count_distinct(*KEY),
        "count_rows": F.count(F.lit(1)),
        "sum": F.sum("_m"),
        "avg": F.avg("_m"),
        "min": F.min("_m"),
        "max": F.max("_m"),
        "count_distinct": F.count_distinct("_m"),
    }
    return rows.groupBy(*[_group(k).alias(k if len(keys) > 1 else "x") for k in keys]).agg(
        *[exprs[a].alias(a) for a in aggs]
    )


def chart_by_date_bucket(
    issues: DataFrame, column: str, bucket: str, start: _dt.date, end: _dt.date,
    display_zone: str = "+09:00", storage_zone: str = STORAGE_ZONE,
) -> DataFrame:
    """Distinct issues by a time column bucketed in a display zone, over an inclusive date range.

    The range bounds are converted to storage time, so the filter is on the
    bare column and reaches the scan; buckets are day, week (ISO, Monday),
    month, quarter or year, labelled with their first day.
    """
    shift = parse_zone_minutes(display_zone) - parse_zone_minutes(storage_zone)
    lo = _dt.datetime.combine(start, _dt.time()) - _dt.timedelta(minutes=shift)
    hi = _dt.datetime.combine(end + _dt.timedelta(days=1), _dt.time()) - _dt.timedelta(minutes=shift)
    c = F.col(column)
    shown = F.to_date(F.timestamp_add("MINUTE", F.lit(shift), c))
    x = shown if bucket == "day" else F.trunc(shown, bucket)
    return (
        issues.filter((c >= F.lit(lo).cast("timestamp_ntz")) & (c < F.lit(hi).cast("timestamp_ntz")))
        .groupBy(x.alias("x"))
        .agg(F.count_distinct(*KEY).alias("y"))
    )


def chart_by_person(issues: DataFrame, role: str = "assignee") -> DataFrame:
    """Distinct issues per user key, labelled with the greatest display name, so namesakes stay apart."""
    key = F.col(f"{role}_user_key")
    label = F.col(f"{role}_display_name")
    return issues.groupBy(_group(key).alias("x")).agg(
        F.when(F.first(key.isNull()), F.lit(NULL_GROUP)).otherwise(F.max(label)).alias("x_label"),
        F.count_distinct(*KEY).alias("y"),
    )


def chart_top_n(chart: DataFrame, agg: str = "count", limit: int = 100, y: str = "y") -> DataFrame:
    """Keep the top ``limit`` axis values by total over series; fold the rest into ``__OTHER__``.

    Ties break on ``x`` ascending.  Folded counts and sums are added (a sum of
    bars, not a new distinct count); min and max take the min or max; an
    average is carried as sum and count (columns ``y_sum`` and ``y_count``).
    """
    if not 1 <= limit <= MAX_CHART_LIMIT:
        raise ValueError(f"limit must be within 1..{MAX_CHART_LIMIT}")
    has_series = "series" in chart.columns
    totals = chart.groupBy("x").agg(F.sum(y if agg != "avg" else "y_count").alias("_t"))
    top = totals.orderBy(F.col("_t").desc(), F.col("x").asc()).limit(limit).select("x", F.lit(True).alias("_top"))
    j = chart.join(F.broadcast(top), "x", "left")
    folded_x = F.when(F.col("_top").isNotNull(), F.col("x")).otherwise(F.lit(OTHER_GROUP))
    keys = [folded_x.alias("x")] + (["series"] if has_series else [])
    if agg in ("count", "count_rows", "count_distinct", "sum"):
        return j.groupBy(*keys).agg(F.sum(y).alias(y))
    if agg == "min":
        return j.groupBy(*keys).agg(F.min(y).alias(y))
    if agg == "max":
        return j.groupBy(*keys).agg(F.max(y).alias(y))
    if agg == "avg":
        return j.groupBy(*keys).agg(
            (F.sum("y_sum") / F.sum("y_count")).alias(y), F.sum("y_sum").alias("y_sum"), F.sum("y_count").alias("y_count")
        )
    raise ValueError(agg)


def drill_down_issues(issues: DataFrame, order: list, limit: int, offset: int = 0, near: int = NEAR_ROWS) -> DataFrame:
    """The sorted, paged issues behind a chart cell, with 1-based ``row_no`` in the whole order.

    ``order`` must be a total order.  For a page that ends within the first ``near`` rows, Spark takes the
    first rows of each partition and merges them.  For a deeper one, the issues are dealt to ranges of the
    order, and only the ranges that the page touches are sorted, so no task holds all rows before it.  Pass
    only the columns to show, as those are written once for a deep page.  A page past the end has no rows.
    """
    end = offset + limit
    if end <= near:
        head = issues.orderBy(*order).limit(end)
        return head.withColumn("row_no", F.row_number().over(Window.orderBy(*order)).cast("int")).filter(F.col("row_no") > offset)
    # The ranges come from a sample, so they are kept before they are counted.
    ranges = materialize(issues.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before, touched = 0, {}
    for part, rows in ranges.groupBy("_range").count().orderBy("_range").collect():
        if before < end and before + rows > offset:
            touched[part] = before
        before += rows
    start = F.lit(0)
    for part, rows in touched.items():
        start = F.when(F.col("_range") == part, rows).otherwise(start)
    rank = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    page = ranges.filter(F.col("_range").isin(*touched)).withColumn("row_no", (rank + start).cast("int"))
    return page.filter((F.col("row_no") > offset) & (F.col("row_no") <= end)).drop("_range")


def review_unified_values(issues: DataFrame, values: DataFrame, unified_members: DataFrame, value_map: DataFrame) -> DataFrame:
    """The raw values of unified fields, what they are mapped to, and how many issues and instances share them.

    One row per instance, field and raw value in use by ``issues``.  ``value`` is the approved canonical value,
    else the raw one; ``mapped`` tells whether there is an approved one.  ``shared_by`` counts the instances
    that have the value in the unified group; 1 marks a value that no other instance has.
    """
    field, raw = ["instance_id", "field_id"], ["unified_id", "instance_id", "field_id", "raw_value"]
    members = unified_members.select(*field, "unified_id", "unified_name").distinct()
    used = (
        values.filter(F.col("val_str").isNotNull()).select("instance_id", "issue_id", "field_id", F.col("val_str").alias("raw_value"))
        .join(members, field).join(issues.select("instance_id", "issue_id"), ["instance_id", "issue_id"], "left_semi")
        .groupBy(*raw, "unified_name").agg(F.count_distinct("issue_id").alias("issues"))
    )
    approved = value_map.select(*raw, "canonical_value").distinct()
    named = materialize(used.join(approved, raw, "left").select(
        *raw, "unified_name", F.coalesce("canonical_value", "raw_value").alias("value"), F.col("canonical_value").isNotNull().alias("mapped"), "issues"
    ))
    shared = named.groupBy("unified_id", "value").agg(F.count_distinct("instance_id").alias("shared_by"))
    return named.join(shared, ["unified_id", "value"]).select(
        "instance_id", "field_id", "raw_value", "unified_id", "unified_name", "value", "mapped", "issues", "shared_by"
    )


# ---- past-state (as-of) charts -------------------------------------------------------------

GRAINS = ("day", "week", "month", "quarter", "year")


def _trunc_py(d: _dt.date, grain: str) -> _dt.date:
    if grain == "day":
        return d
    if grain == "week":
        return d - _dt.timedelta(days=d.weekday())
    if grain == "month":
        return d.replace(day=1)
    if grain == "quarter":
        return d.replace(month=(d.month - 1) // 3 * 3 + 1, day=1)
    return d.replace(month=1, day=1)


def _trunc(d: F.Column, grain: str) -> F.Column:
    return d if grain == "day" else F.trunc(d, grain)


def _step(d: F.Column, grain: str, n: int = 1) -> F.Column:
    if grain == "day":
        return F.date_add(d, n)
    if grain == "week":
        return F.date_add(d, 7 * n)
    months = {"month": 1, "quarter": 3, "year": 12}[grain]
    return F.add_months(d, months * n)


def _interval(grain: str) -> F.Column:
    return {
        "day": F.expr("INTERVAL 1 DAY"),
        "week": F.expr("INTERVAL 7 DAYS"),
        "month": F.expr("INTERVAL 1 MONTH"),
        "quarter": F.expr("INTERVAL 3 MONTHS"),
        "year": F.expr("INTERVAL 1 YEAR"),
    }[grain]


def snapshot_counts(
    intervals: DataFrame, start: _dt.date, end: _dt.date, grain: str = "day", group_cols=(),
    display_zone: str = "+09:00", storage_zone: str = STORAGE_ZONE,
) -> DataFrame:
    """Count intervals holding each snapshot instant, per group, without expanding intervals.

    Snapshot of period P (labelled with P's first day) is the start of the
    next period, capped at ``end`` + 1 day, in the display zone; an interval
    ``[valid_from, valid_to)`` holds snapshot t when ``valid_from <= t < valid_to``.
    Each interval contributes +1 at its first held snapshot and -1 after its
    last; a running sum over the calendar gives the counts, and only the
    result rows (group x snapshot) are ever materialized.  Counts equal
    distinct issues when each issue's intervals in a group do not overlap.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    if end < start:
        raise ValueError("range end before start")
    if (end - start).days + 1 > MAX_ASOF_DAYS:
        raise ValueError(f"an as-of range may not exceed {MAX_ASOF_DAYS} days")
    group_cols = list(group_cols)
    shift = parse_zone_minutes(display_zone) - parse_zone_minutes(storage_zone)
    first_label = F.lit(_trunc_py(start, grain))
    last_label = F.lit(_trunc_py(end, grain))
    past = _step(last_label, grain)
    cap = F.lit(_dt.datetime.combine(end + _dt.timedelta(days=1), _dt.time())).cast("timestamp_ntz")

    def shown(c: str) -> F.Column:
        return F.when(F.col(c) == sentinel(), sentinel()).otherwise(F.timestamp_add("MINUTE", F.lit(shift), F.col(c)))

    def first_at_or_after(x: F.Column) -> F.Column:
        label = _trunc(F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), x)), grain)
        return F.when(x > cap, past).otherwise(F.greatest(label, first_label))

    spans = intervals.select(
        *group_cols,
        first_at_or_after(shown("valid_from")).alias("_lo"),
        first_at_or_after(shown("valid_to")).alias("_hi"),
    ).filter(F.col("_lo") < F.col("_hi"))
    deltas = spans.select(
        *group_cols,
        F.explode(F.array(
            F.struct(F.col("_lo").alias("label"), F.lit(1).alias("d")),
            F.struct(F.col("_hi").alias("label"), F.lit(-1).alias("d")),
        )).alias("_e"),
    ).select(*group_cols, "_e.label", "_e.d")
    changes = deltas.groupBy(*group_cols, "label").agg(F.sum("d").alias("d"))
    w = Window.partitionBy(*group_cols).orderBy("label") if group_cols else Window.orderBy("label")
    runs = changes.withColumn("y", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_next", F.coalesce(F.lead("label").over(w), past)
    ).filter((F.col("y") > 0) & (F.col("label") < past))
    expanded = runs.select(
        *group_cols,
        F.explode(F.sequence(F.col("label"), _step(F.col("_next"), grain, -1), _interval(grain))).alias("x"),
        F.col("y").cast("long").alias("y"),
    )
    return expanded.filter(F.col("x") <= last_label)


def asof_segments(history: DataFrame, field_ids: list[str]) -> DataFrame:
    """Elementary segments per issue over which the listed fields all keep one value.

    Boundaries of all listed fields are merged per issue, and each field's
    value is carried forward from its latest boundary, so the work is linear
    in the issue's history (no pairing of intervals).  Two columns per field
    hold its text and, as ``<field>:id``, its id (NULL when the field has no interval yet).
    """
    h = history.filter(F.col("field_id").isin(*field_ids))
    ev = h.groupBy(*KEY, "valid_from").agg(*[
        F.max(F.when(F.col("field_id") == f, F.struct(F.col("val_str").alias("v"), "val_id"))).alias(f"_f{i}")
        for i, f in enumerate(field_ids)
    ])
    w = Window.partitionBy(*KEY).orderBy("valid_from")
    carry = w.rowsBetween(Window.unboundedPreceding, 0)
    for i, _ in enumerate(field_ids):
        ev = ev.withColumn(f"_f{i}", F.last(f"_f{i}", ignorenulls=True).over(carry))
    ev = ev.withColumn("valid_to", F.coalesce(F.lead("valid_from").over(w), sentinel()))
    return ev.select(
        *KEY, "valid_from", "valid_to", *[F.col(f"_f{i}.v").alias(f) for i, f in enumerate(field_ids)],
        *[F.col(f"_f{i}.val_id").alias(f"{f}:id") for i, f in enumerate(field_ids)],
    )


def tracked_field_of(ref: str, kind: str) -> str:
    """History field id of a filter reference (issue column name or EAV field id)."""
    return COLUMN_FIELD.get(ref, ref) if kind == "system" else ref


def chart_asof(
    history: DataFrame, issues: DataFrame, start: _dt.date, end: _dt.date, grain: str = "day",
    display_zone: str = "+09:00", series_field: str = "status_category", group_cols=(),
    series_values=None, by_id: bool = False,
) -> DataFrame:
    """Issue counts per snapshot by a field's past value, from field history.

    With ``by_id``, the series is the value's id instead of its text: people who share a name stay apart.

    ``issues`` restricts the issues (deleted ones already excluded) and may
    carry ``group_cols`` such as the project.  Returns x, series and y (y > 0).
    """
    group_cols = list(group_cols)
    h = history.filter(F.col("field_id") == series_field).select(*KEY, "valid_from", "valid_to", F.col("val_id" if by_id else "val_str").alias("series"))
    if series_values is not None:
        h = h.filter(F.col("series").isin(*series_values))
    h = h.join(issues.select(*KEY, *group_cols), KEY)
    return snapshot_counts(h, start, end, grain, group_cols + ["series"], display_zone)


def filter_asof(
    history: DataFrame, issues: DataFrame, values: DataFrame, filters, tracked_fields,
    start: _dt.date, end: _dt.date, grain: str = "day", display_zone: str = "+09:00",
    series_field: str | None = None,
):
    """As-of chart with filters: fields with history are tested at each snapshot, others today.

    Returns ``(counts, applied_as_current)``: counts by snapshot (and series
    when ``series_field`` is given) and the sorted refs filtered on current values.
    """
    tracked = set(tracked_fields)
    asof_f = [f for f in filters if tracked_field_of(f.ref, f.kind) in tracked]
    current_f = [f for f in filters if f not in asof_f]
    applied_as_current = sorted({f.ref for f in current_f})
    iss = filter_issues(issues, values, current_f)
    fields = sorted({tracked_field_of(f.ref, f.kind) for f in asof_f} | ({series_field} if series_field else set()))
    if not fields:
        fields = ["status"]
    seg = asof_segments(history, fields).join(iss.select(*KEY), KEY, "left_semi")
    for f in asof_f:
        fid = tracked_field_of(f.ref, f.kind)
        # A filter on a person's key is tested on the id of the past value, not on its text.
        is_id = f.kind == "system" and f.ref == TRACKED_FIXED_FIELDS.get(fid, (None, None))[1]
        past = F.col(f"{fid}:id" if is_id else fid)
        seg = seg.filter(F.coalesce(_predicate(past, T.StringType(), f.op, f.values), F.lit(False)))
    groups = []
    if series_field:
        seg = seg.withColumn("series", _group(series_field))
        groups = ["series"]
    # Segments of one issue tile its life from creation, so a snapshot falls
    # in at most one of them and counting segments counts distinct issues.
    counts = snapshot_counts(seg, start, end, grain, groups, display_zone)
    if not groups:  # every snapshot has a row, also where no issue matches
        step = F.expr("INTERVAL 3 MONTH" if grain == "quarter" else f"INTERVAL 1 {grain}")
        first, last = F.lit(_trunc_py(start, grain)), F.lit(_trunc_py(end, grain))
        calendar = history.sparkSession.range(1).select(F.explode(F.sequence(first, last, step)).alias("x"))
        counts = calendar.join(counts, "x", "left").select("x", F.coalesce("y", F.lit(0)).cast("long").alias("y"))
    return counts, applied_as_current
