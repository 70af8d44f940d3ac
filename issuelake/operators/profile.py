"""Field profiles: how many undeleted issues per project carry each field, and how many values.

Profiles are two aggregate passes (one over value rows, one over the fixed
columns unpivoted), never one query per field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issuelake.constants import FIXED_FIELDS, TIME_TRACKING_FIELDS

KEY = ["instance_id", "issue_id"]
PKEY = ["instance_id", "project_id", "field_id"]


def _undeleted(issues: DataFrame) -> DataFrame:
    return issues.filter(F.col("deleted_at").isNull()) if "deleted_at" in issues.columns else issues


def profile_custom_fields(values: DataFrame, issues: DataFrame) -> DataFrame:
    """Per project and EAV field: distinct issues with a value row and distinct non-NULL values.

    A value is its text, else its number, else its time to the microsecond;
    a blank text counts the issue but gives no value.
    """
    iss = _undeleted(issues).select(*KEY, "project_id")
    v = F.coalesce(F.col("val_str"), F.col("val_num").cast("string"), F.col("val_date").cast("string"))
    return (
        values.join(iss, KEY)
        .groupBy(*PKEY)
        .agg(F.count_distinct("issue_id").alias("issue_count"), F.count_distinct(v).alias("distinct_value_count"))
    )


# The fixed fields and the issue column profiled for each (people by user key).
PROFILED_COLUMNS = {fid: spec[0] for fid, spec in FIXED_FIELDS.items()}


def profile_fixed_columns(issues: DataFrame, catalog: DataFrame) -> DataFrame:
    """Non-NULL and distinct counts of the 17 fixed columns per project, in one scan.

    The columns are unpivoted to (field, text) rows and aggregated once;
    projects with an issue get every field of their instance's catalog, zero
    counts included.
    """
    cells = F.array(*[
        F.struct(F.lit(fid).alias("field_id"), F.col(col).cast("string").alias("v"))
        for fid, col in PROFILED_COLUMNS.items()
    ])
    long = _undeleted(issues).select("instance_id", "project_id", F.inline(cells))
    present = catalog.select("instance_id", "field_id").distinct()
    return (
        long.join(F.broadcast(present), ["instance_id", "field_id"], "left_semi")
        .groupBy(*PKEY)
        .agg(F.count("v").alias("issue_count"), F.count_distinct("v").alias("distinct_value_count"))
    )


def daily_profile(issues: DataFrame, values: DataFrame, catalog: DataFrame, now) -> DataFrame:
    """Profile of every catalogued field in every project having an issue.

    Fixed columns come from ``profile_fixed_columns``; EAV fields from
    ``profile_custom_fields``, with zero counts for fields absent from a project.
    """
    now = F.lit(now).cast("timestamp_ntz")
    fixed = profile_fixed_columns(issues, catalog.filter(F.col("storage_kind") == "COLUMN"))
    eav_fields = catalog.filter(F.col("storage_kind") == "EAV").select("instance_id", "field_id")
    projects = _undeleted(issues).select("instance_id", "project_id").distinct()
    pairs = projects.join(F.broadcast(eav_fields), "instance_id")
    custom = profile_custom_fields(values, issues)
    eav = pairs.join(custom, PKEY, "left").select(
        *PKEY,
        F.coalesce("issue_count", F.lit(0)).cast("long").alias("issue_count"),
        F.coalesce("distinct_value_count", F.lit(0)).cast("long").alias("distinct_value_count"),
    )
    return fixed.unionByName(eav).withColumn("last_profiled_at", now)


def find_unused_measures(profile: DataFrame) -> DataFrame:
    """Time-tracking fields whose count is 0 in every profiled project of the instance."""
    return (
        profile.filter(F.col("field_id").isin(*TIME_TRACKING_FIELDS))
        .groupBy("instance_id", "field_id")
        .agg(F.count("*").alias("n_projects"), F.bool_and(F.col("issue_count") == 0).alias("_unused"))
        .filter("_unused")
        .drop("_unused")
    )


def merge_profile(profile: DataFrame, fresh: DataFrame, now) -> DataFrame:
    """Overlay a fresh profile: fresh pairs take their counts and ``now``; stored-only pairs of a profiled instance drop to 0."""
    now = F.lit(now).cast("timestamp_ntz")
    s = profile.alias("s")
    f = fresh.select(*PKEY, "issue_count", "distinct_value_count").withColumn("_m", F.lit(True)).alias("f")
    profiled = fresh.select("instance_id").distinct().withColumn("_inst", F.lit(True))
    j = s.join(f, PKEY, "full_outer").join(F.broadcast(profiled), "instance_id", "left")
    in_fresh = F.col("f._m").isNotNull()
    zeroed = F.col("_inst").isNotNull()
    return j.select(
        *PKEY,
        F.when(in_fresh, F.col("f.issue_count")).when(zeroed, F.lit(0)).otherwise(F.col("s.issue_count")).cast("long").alias("issue_count"),
        F.when(in_fresh, F.col("f.distinct_value_count")).when(zeroed, F.lit(0)).otherwise(F.col("s.distinct_value_count")).cast("long").alias("distinct_value_count"),
        F.when(in_fresh, now).otherwise(F.col("s.last_profiled_at")).alias("last_profiled_at"),
    )


def rank_axis_candidates(profile: DataFrame, fields: DataFrame, min_issues: int = 0) -> DataFrame:
    """Dimension fields per project ranked by issue count, then name (binary), then id."""
    dims = fields.filter(F.col("is_dimension")).select("instance_id", "field_id", "field_name")
    w = Window.partitionBy("instance_id", "project_id").orderBy(
        F.col("issue_count").desc(), F.col("field_name").asc(), F.col("field_id").asc()
    )
    return (
        profile.join(F.broadcast(dims), ["instance_id", "field_id"])
        .filter(F.col("issue_count") >= min_issues)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .select("instance_id", "project_id", "field_id", "field_name", "issue_count", "rank")
    )
