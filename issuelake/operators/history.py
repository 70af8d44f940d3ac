"""Field history: validity intervals rebuilt from change logs (slowly changing dimension, type 2).

Intervals are half-open ``[valid_from, valid_to)``; the open end is the
sentinel 9999-12-31 00:00:00, never NULL.  All work is keyed by issue and
field, so it partitions on the issue key; a single issue's change log is the
largest group any step sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issuelake.constants import (
    SENTINEL_TEXT,
    TRACKED_FIXED_FIELDS,
    UNDEFINED_CATEGORY,
    VAL_ID_BYTES,
    VAL_STR_BYTES,
)
from issuelake.functions import cut_bytes, ntz_text
from issuelake.operators.issues import status_map
from issuelake.session import materialize

KEY = ["instance_id", "issue_id"]
FKEY = KEY + ["field_id"]
HISTORY_COLUMNS = ("instance_id", "issue_id", "field_id", "valid_from", "valid_to", "val_str", "val_id")
HISTORY_SCHEMA = (
    "instance_id int, issue_id string, field_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, val_str string, val_id string"
)


def sentinel() -> F.Column:
    return F.lit(SENTINEL_TEXT).cast("timestamp_ntz")


def current_field_values(issues: DataFrame, values: DataFrame, catalog: DataFrame) -> DataFrame:
    """Current (text, id) per issue for every dimension field history tracks.

    Seven fixed fields always have a row, NULLs included (people carry the
    display name as text and the user key as id).  EAV dimension fields have a
    row when a ``val_seq = 0`` value exists; its ``val_str`` is NULL for
    numbers and dates.
    """
    fixed = F.array(*[
        F.struct(
            F.lit(fid).alias("field_id"),
            F.col(text).alias("val_str"),
            (F.col(idc) if idc else F.lit(None).cast("string")).alias("val_id"),
        )
        for fid, (text, idc) in TRACKED_FIXED_FIELDS.items()
    ])
    fixed_rows = issues.select(*KEY, F.inline(fixed))
    dims = catalog.filter((F.col("storage_kind") == "EAV") & F.col("is_dimension")).select("instance_id", "field_id")
    eav_rows = (
        values.filter(F.col("val_seq") == 0)
        .join(F.broadcast(dims), ["instance_id", "field_id"], "left_semi")
        .join(issues.select(*KEY), KEY, "left_semi")
        .select(*FKEY, "val_str", "val_id")
    )
    return fixed_rows.unionByName(eav_rows)


def dimension_changes(resolved_changes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Change rows whose field resolved to a dimension field of the instance."""
    dims = catalog.filter(F.col("is_dimension")).select("instance_id", "field_id")
    return resolved_changes.filter(F.col("field_id").isNotNull()).join(
        F.broadcast(dims), ["instance_id", "field_id"], "left_semi"
    )


def build_field_intervals(issues: DataFrame, changes: DataFrame, current: DataFrame) -> DataFrame:
    """Gap-free, non-overlapping intervals per issue and field, from creation to the open end.

    ``changes`` are dimension changes (``dimension_changes``).  A field with
    changes starts at ``created_at`` with the first change's *from* value; each
    change opens an interval at ``max(changed_at, created_at)`` with its *to*
    value, the last of equal starts winning.  Changes are ordered by
    ``changed_at``, ``item_seq``, then history id numerically and as text.  A
    field with no change but a current row gets one interval holding it.
    Texts are not cut and the open interval is not reconciled here.
    """
    created = issues.select(*KEY, "created_at")
    ch = changes.join(created, KEY).withColumn(
        "_hid", F.col("history_id").try_cast("decimal(38,0)")
    )
    w_ord = Window.partitionBy(*FKEY).orderBy("changed_at", "item_seq", "_hid", "history_id")
    ch = ch.withColumn("_ord", F.row_number().over(w_ord))
    points = F.array(
        F.when(
            F.col("_ord") == 1,
            F.struct(
                F.col("created_at").alias("b"), F.lit(0).alias("o"),
                F.col("from_str").alias("s"), F.col("from_id").alias("i"),
            ),
        ),
        F.struct(
            F.greatest("changed_at", "created_at").alias("b"), F.col("_ord").alias("o"),
            F.col("to_str").alias("s"), F.col("to_id").alias("i"),
        ),
    )
    pts = ch.select(*FKEY, F.explode(F.array_compact(points)).alias("p")).select(*FKEY, "p.*")
    w_b = Window.partitionBy(*FKEY).orderBy("b", "o")
    last_of_equal = pts.withColumn("_next_b", F.lead("b").over(w_b)).filter(
        F.col("_next_b").isNull() | (F.col("_next_b") > F.col("b"))
    )
    changed = last_of_equal.withColumn(
        "valid_to", F.coalesce(F.lead("b").over(w_b), sentinel())
    ).select(
        *FKEY, F.col("b").alias("valid_from"), "valid_to", F.col("s").alias("val_str"), F.col("i").alias("val_id")
    ).filter(F.col("valid_from") < F.col("valid_to"))
    unchanged = (
        current.join(changes.select(*FKEY).distinct(), FKEY, "left_anti")
        .join(created, KEY)
        .select(*FKEY, F.col("created_at").alias("valid_from"), sentinel().alias("valid_to"), "val_str", "val_id")
    )
    return changed.unionByName(unchanged)


def reconcile_interval_endpoints(history: DataFrame, current: DataFrame, changed_fields: DataFrame) -> DataFrame:
    """Make open intervals agree with known current values; flag the changes the log lost.

    For (issue, field) pairs in ``changed_fields`` with a current row whose
    text differs from the open interval's (NULL-safe), the current text and id
    replace the interval's and ``mismatch`` is true.  A field with no current
    row is never flagged.  No interval is added or moved.
    """
    cur = current.select(*FKEY, F.col("val_str").alias("_cs"), F.col("val_id").alias("_ci"), F.lit(True).alias("_known"))
    flagged = changed_fields.select(*FKEY).distinct().withColumn("_changed", F.lit(True))
    j = history.join(cur, FKEY, "left").join(flagged, FKEY, "left")
    is_open = F.col("valid_to") == sentinel()
    mismatch = (
        is_open & F.col("_changed").isNotNull() & F.col("_known").isNotNull()
        & ~F.col("val_str").eqNullSafe(F.col("_cs"))
    )
    return j.select(
        *FKEY, "valid_from", "valid_to",
        F.when(mismatch, F.col("_cs")).otherwise(F.col("val_str")).alias("val_str"),
        F.when(mismatch, F.col("_ci")).otherwise(F.col("val_id")).alias("val_id"),
        F.coalesce(mismatch, F.lit(False)).alias("mismatch"),
        (is_open & F.col("_changed").isNotNull()).alias("_open_changed"),
    )


def cut_history_text(history: DataFrame) -> DataFrame:
    """Cut history texts to their stored byte limits."""
    return history.withColumn("val_str", cut_bytes("val_str", VAL_STR_BYTES)).withColumn(
        "val_id", cut_bytes("val_id", VAL_ID_BYTES)
    )


def merge_category_intervals(history: DataFrame, statuses: DataFrame) -> DataFrame:
    """Status intervals mapped to status categories, consecutive equal categories merged.

    Unknown or NULL names and NULL categories map to ``undefined``; ``val_id``
    is NULL.  Rows have ``field_id`` ``status_category``.
    """
    m = status_map(statuses)
    st = history.filter(F.col("field_id") == "status").join(
        F.broadcast(m.withColumnRenamed("status_name", "val_str")), ["instance_id", "val_str"], "left"
    ).withColumn("_cat", F.coalesce(F.col("mapped_category"), F.lit(UNDEFINED_CATEGORY)))
    w = Window.partitionBy(*KEY).orderBy("valid_from")
    starts = st.withColumn("_prev", F.lag("_cat").over(w)).filter(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("_cat"))
    )
    return starts.select(
        *KEY,
        F.lit("status_category").alias("field_id"),
        "valid_from",
        F.coalesce(F.lead("valid_from").over(w), sentinel()).alias("valid_to"),
        F.col("_cat").alias("val_str"),
        F.lit(None).cast("string").alias("val_id"),
    )


def rebuild_field_history(
    issues: DataFrame, resolved_changes: DataFrame, values: DataFrame, catalog: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Every issue's field intervals and status-category intervals, from its whole change log.

    Composition: current values, intervals, reconciliation of open intervals,
    text cut, then category intervals from the reconciled status intervals.
    Returns the history table (``valid_to`` as a timestamp) with a ``mismatch`` flag.
    """
    current = current_field_values(issues, values, catalog)
    dim_changes = dimension_changes(resolved_changes, catalog)
    raw = build_field_intervals(issues, dim_changes, current)
    rec = reconcile_interval_endpoints(raw, current, dim_changes).drop("_open_changed")
    cut = materialize(cut_history_text(rec))  # the status intervals are read from it again
    cats = merge_category_intervals(cut, statuses).withColumn("mismatch", F.lit(False))
    return cut.unionByName(cats)


def history_as_text(history: DataFrame) -> DataFrame:
    """History with ``valid_to`` as ``yyyy-MM-dd HH:mm:ss`` text (the sentinel is outside pandas' range)."""
    return history.select(
        "instance_id", "issue_id", "field_id", "valid_from",
        ntz_text("valid_to").alias("valid_to"), "val_str", "val_id",
    )


def first_done_at(issues: DataFrame, history: DataFrame) -> DataFrame:
    """Earliest start of a ``done`` status-category interval per issue; NULL when none.

    Reopening does not move it and no resolution is needed.  It is always
    recomputed from the history, never kept from an earlier value.
    """
    done = (
        history.filter((F.col("field_id") == "status_category") & (F.col("val_str") == "done"))
        .groupBy(*KEY)
        .agg(F.min("valid_from").alias("first_done_at"))
    )
    return issues.drop("first_done_at").join(done, KEY, "left") if "first_done_at" in issues.columns else issues.join(done, KEY, "left")


def observed_status_categories(issues: DataFrame) -> DataFrame:
    """Fallback status map from stored issues: the category of the most recently updated issue per name."""
    return (
        issues.filter(F.col("status_name").isNotNull())
        .groupBy("instance_id", "status_name")
        .agg(F.max_by("status_category", F.struct("updated_at", "issue_id")).alias("status_category"))
    )


def audit_history(history: DataFrame, current: DataFrame) -> DataFrame:
    """(issue, field) pairs whose history breaks a rule.

    Each tracked field must have exactly one open interval, and its text must
    equal the current text (NULL-safe, both cut to 1,000 bytes) where a current
    row exists.
    """
    h = history.filter(F.col("field_id") != "status_category")
    is_open = F.col("valid_to") == sentinel()
    cur = current.select(*FKEY, cut_bytes("val_str", VAL_STR_BYTES).alias("_cs"), F.lit(True).alias("_known"))
    j = h.join(cur, FKEY, "left")
    bad_value = is_open & F.col("_known").isNotNull() & ~cut_bytes("val_str", VAL_STR_BYTES).eqNullSafe(F.col("_cs"))
    agg = j.groupBy(*FKEY).agg(
        F.count_if(is_open).alias("open_count"),
        (~F.bool_or(bad_value)).alias("value_matches"),
    )
    return agg.filter((F.col("open_count") != 1) | ~F.col("value_matches"))
