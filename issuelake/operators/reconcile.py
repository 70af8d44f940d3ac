"""Daily reconciliation of stored issues against the live listings: deletes and moves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["instance_id", "issue_id"]


def find_missing_issues(issues: DataFrame, live_ids: DataFrame, projects: DataFrame) -> DataFrame:
    """Undeleted issues of enabled projects absent from **their own** project's live listing.

    The listing must be complete for every project passed in ``projects``;
    a missing listing would look like mass deletion.
    """
    enabled = projects.filter("is_enabled").select("instance_id", "project_id")
    stored = issues
    if "deleted_at" in issues.columns:
        stored = stored.filter(F.col("deleted_at").isNull())
    stored = stored.select(*KEY, "project_id").join(F.broadcast(enabled), ["instance_id", "project_id"], "left_semi")
    listed = live_ids.select("instance_id", "project_id", "issue_id")
    return stored.join(listed, ["instance_id", "project_id", "issue_id"], "left_anti")


def classify_missing_issues(missing: DataFrame, locations: DataFrame, allowed_projects: DataFrame) -> DataFrame:
    """Found nowhere: DELETED; found in an allowed project: MOVED_IN; elsewhere: MOVED_OUT.

    ``locations`` holds one lookup answer per issue (project and key NULL when
    not found); ``allowed_projects`` the (instance_id, project_id) set.
    """
    loc = locations.dropDuplicates(KEY).select(
        *KEY, F.col("project_id").alias("found_project_id"), F.col("issue_key").alias("found_issue_key")
    )
    allowed = allowed_projects.select("instance_id", F.col("project_id").alias("found_project_id")).distinct().withColumn(
        "_allowed", F.lit(True)
    )
    j = missing.join(loc, KEY, "left").join(F.broadcast(allowed), ["instance_id", "found_project_id"], "left")
    verdict = (
        F.when(F.col("found_project_id").isNull(), "DELETED")
        .when(F.col("_allowed").isNotNull(), "MOVED_IN")
        .otherwise("MOVED_OUT")
    )
    return j.select(
        *KEY, "project_id", verdict.alias("verdict"),
        F.when(F.col("found_project_id").isNotNull(), F.col("found_project_id")).alias("found_project_id"),
        F.when(F.col("found_project_id").isNotNull(), F.col("found_issue_key")).alias("found_issue_key"),
    )


def apply_delete_verdicts(issues: DataFrame, verdicts: DataFrame, now) -> DataFrame:
    """Soft-delete DELETED and MOVED_OUT issues; relocate MOVED_IN ones and clear their delete.

    Child value, change and history rows are untouched.
    """
    now = F.lit(now).cast("timestamp_ntz") if not isinstance(now, F.Column) else now
    v = verdicts.select(*KEY, F.col("verdict").alias("_v"), F.col("found_project_id").alias("_p"), F.col("found_issue_key").alias("_k"))
    j = issues.join(v, KEY, "left")
    gone = F.col("_v").isin("DELETED", "MOVED_OUT")
    moved_in = F.col("_v") == "MOVED_IN"
    old_deleted = F.col("deleted_at") if "deleted_at" in issues.columns else F.lit(None).cast("timestamp_ntz")
    old_reason = F.col("delete_reason") if "delete_reason" in issues.columns else F.lit(None).cast("string")
    out = (
        j.withColumn("project_id", F.when(moved_in, F.col("_p")).otherwise(F.col("project_id")))
        .withColumn("issue_key", F.when(moved_in, F.col("_k")).otherwise(F.col("issue_key")))
        .withColumn("deleted_at", F.when(gone, now).when(moved_in, F.lit(None)).otherwise(old_deleted).cast("timestamp_ntz"))
        .withColumn("delete_reason", F.when(gone, F.col("_v")).when(moved_in, F.lit(None)).otherwise(old_reason).cast("string"))
    )
    return out.drop("_v", "_p", "_k")


def find_lost_issues(listed: DataFrame, stored: DataFrame, documents: DataFrame) -> DataFrame:
    """Live issues that aren't stored under their listed project, each with the cause.

    ``listed`` and ``stored`` have instance_id, project_id and issue_id; ``documents`` has one row per
    landed document with instance_id, issue_id, landed_at and ``sound`` (nothing speaks against loading it).

    ``cause`` is ``other_project`` (stored there), ``never_landed``, ``rejected`` (no document is sound) or
    ``passed_over`` (a sound one landed, yet the load left it out).
    """
    landed = documents.groupBy(*KEY).agg(F.max("landed_at").alias("last_landed_at"), F.bool_or("sound").alias("_sound"))
    lost = listed.select(*KEY, "project_id").distinct().join(
        stored.select(*KEY, F.col("project_id").alias("stored_project_id"), F.lit(True).alias("_stored")), KEY, "left"
    ).filter(~F.col("stored_project_id").eqNullSafe(F.col("project_id")))
    cause = (
        F.when(F.col("_stored"), "other_project")
        .when(F.col("last_landed_at").isNull(), "never_landed")
        .when(~F.col("_sound"), "rejected")
        .otherwise("passed_over")
    )
    return lost.join(landed, KEY, "left").select(
        "instance_id", "project_id", "issue_id", cause.alias("cause"), "stored_project_id", "last_landed_at"
    )
