"""Jobs that work on stored tables: the daily run, the rebuild of values from the archive, past states and flow times."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuelake.constants import NULL_GROUP
from issuelake.operators import catalog as cat
from issuelake.operators.charts import asof_segments
from issuelake.operators.history import history_as_text
from issuelake.operators.profile import daily_profile, merge_profile
from issuelake.operators.reconcile import apply_delete_verdicts, classify_missing_issues, find_missing_issues
from issuelake.operators.values import VALUE_COLUMNS, shred_field_values
from issuelake.plans.store import Landing
from issuelake.plans.state import SyncState
from issuelake.plans.sync import hourly_sync, new_state_folder
from issuelake.session import work_dir
from issuelake.sources.sinks import archive_raw_payloads

KEY = ["instance_id", "issue_id"]
#: When the daily job runs in the reports below.
RUNS = (_dt.datetime(2026, 10, 1, 6), _dt.datetime(2026, 10, 2, 6))


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` as a written table, read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class DailyTables:
    """The stored tables that daily runs read and replace; each run writes new versions below ``folder``."""

    def __init__(self, land: Landing, folder: str):
        self.land, self.folder = land, folder
        self.issues = stored(land.backfill.issues, f"{folder}/issues")
        self.values = stored(land.backfill.values.select(*VALUE_COLUMNS), f"{folder}/values")
        self.profile: DataFrame | None = None

    def _update_catalog(self, at: str, now: _dt.datetime) -> None:
        stored(cat.catalog_sync(self.land.field_defs), f"{at}/fields")
        stored(self.land.projects, f"{at}/projects")

    def _update_profile(self, at: str, now: _dt.datetime) -> None:
        fresh = daily_profile(self.issues, self.values, self.land.catalog, now)
        self.profile = stored(fresh if self.profile is None else merge_profile(self.profile, fresh, now), f"{at}/profile")

    def _mark_missing(self, at: str, now: _dt.datetime) -> None:
        missing = find_missing_issues(self.issues, self.land.table("live_listings"), self.land.projects)
        verdicts = classify_missing_issues(missing, self.land.table("issue_lookups"), self.land.enabled_projects)
        self.issues = stored(apply_delete_verdicts(self.issues, verdicts, now), f"{at}/issues")

    def run(self, now: _dt.datetime) -> None:
        """One daily run.  A step that fails keeps its old table and doesn't stop the others; the errors are raised at the end."""
        errors = []
        for step in (self._update_catalog, self._update_profile, self._mark_missing):
            try:
                step(f"{self.folder}/{now:%Y%m%dT%H%M%S}", now)
            except Exception as e:
                errors.append(e)
        if errors:
            raise ExceptionGroup("steps of the daily run failed", errors)


def daily_run(spark: SparkSession, root: str) -> DataFrame:
    """The stored profile after two daily runs, the second of which sees the deletions and moves of the first."""
    tables = DailyTables(Landing(spark, root), f"{work_dir(spark)}/daily-{uuid.uuid4().hex}")
    for now in RUNS:
        tables.run(now)
    return tables.profile


def compare_values(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per field: value rows on either side, and the issues whose values differ."""
    row = F.struct("val_seq", "val_str", "val_num", "val_date", "val_id")
    both = before.select(*KEY, "field_id", row.alias("old"), F.lit(None).cast(before.select(row.alias("r")).schema["r"].dataType).alias("new"))
    both = both.unionByName(after.select(*KEY, "field_id", F.lit(None).cast(both.schema["old"].dataType).alias("old"), row.alias("new")))
    return (
        both.groupBy(*KEY, "field_id")
        .agg(F.sort_array(F.collect_list("old")).alias("old"), F.sort_array(F.collect_list("new")).alias("new"))
        .groupBy("instance_id", "field_id")
        .agg(
            F.sum(F.size("old")).cast("long").alias("rows_before"),
            F.sum(F.size("new")).cast("long").alias("rows_after"),
            F.count_if(~F.array_distinct("old").eqNullSafe(F.array_distinct("new"))).alias("issues_changed"),
        )
    )


def reparse_archive(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the values table from the archived documents with the latest field catalog; report what changes per field."""
    land = Landing(spark, root)
    folder = f"{work_dir(spark)}/archive-{uuid.uuid4().hex}"
    kept = land.load(land.current_valid)
    raw = stored(archive_raw_payloads(kept.current, kept.histories), f"{folder}/raw")
    documents = raw.select(*KEY, F.parse_json("payload").alias("doc"))
    first = cat.classify_fields(cat.with_synthetic_fields(cat.scan_field_catalog(cat.first_fetch(land.field_defs))))
    old = stored(shred_field_values(documents, first, land.zone), f"{folder}/values-1")
    new = stored(shred_field_values(documents, land.catalog, land.zone), f"{folder}/values-2")
    return compare_values(old, new)


def values_as_of(history: DataFrame, issues: DataFrame, at: _dt.datetime, issue: tuple[int, str] | None = None) -> DataFrame:
    """Every tracked field of ``issues`` as it was at ``at`` (storage time); of one (instance, issue id) if given."""
    t = F.lit(at).cast("timestamp_ntz")
    held = history.where((F.col("valid_from") <= t) & (t < F.col("valid_to")))
    if issue is not None:
        held = held.where((F.col("instance_id") == issue[0]) & (F.col("issue_id") == issue[1]))
    return held.join(issues.select(*KEY, "project_id", "issue_key"), KEY).select(
        *KEY, "field_id", "project_id", "issue_key", "val_str", "val_id", F.col("valid_from").alias("since")
    )


def history_as_of_issue(spark: SparkSession, root: str, issue: tuple[int, str] | None = None) -> DataFrame:
    """Field values at the start of July 2026, read from the written history table."""
    loaded = Landing(spark, root).backfill
    history = stored(loaded.history, f"{work_dir(spark)}/history-{uuid.uuid4().hex}")
    return values_as_of(history, loaded.chart_issues(RUNS[0]), _dt.datetime(2026, 7, 1), issue)


def _seconds(start: str, end: str):
    return F.expr(f"CAST(CAST({end} - {start} AS INTERVAL SECOND) AS DECIMAL(24, 6))")


def flow_times(issues: DataFrame, history: DataFrame) -> DataFrame:
    """Per project and month of first completion: finished issues, quantiles of their lead time, and time spent waiting and active.

    ``issues`` has ``first_done_at``.  Quantiles are lead times that occur; no interpolation.
    """
    done = issues.where("first_done_at IS NOT NULL").select(*KEY, "project_id", "created_at", "first_done_at")
    spent = (
        history.where("field_id = 'status_category' AND val_str IN ('new', 'indeterminate')")
        .join(done.select(*KEY, "first_done_at"), KEY).where("valid_from < first_done_at")
        .withColumn("until", F.least("valid_to", "first_done_at"))
        .groupBy(*KEY).agg(*[
            F.sum(F.when(F.col("val_str") == category, _seconds("valid_from", "until"))).alias(name)
            for category, name in (("new", "waiting"), ("indeterminate", "active"))
        ])
    )
    return (
        done.withColumn("lead", _seconds("created_at", "first_done_at").cast("double")).join(spent, KEY, "left")
        .groupBy("instance_id", "project_id", F.trunc("first_done_at", "month").alias("month"))
        .agg(
            F.count("*").alias("done_issues"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lead)").alias("lead_p50_sec"),
            F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY lead)").alias("lead_p90_sec"),
            F.coalesce(F.sum("waiting"), F.lit(0)).cast("double").alias("waiting_sec"),
            F.coalesce(F.sum("active"), F.lit(0)).cast("double").alias("active_sec"),
        )
    )


def flow_report(spark: SparkSession, root: str) -> DataFrame:
    """How long finished issues took, and how much of that time they waited or were worked on."""
    loaded = Landing(spark, root).backfill
    return flow_times(loaded.chart_issues(RUNS[0], with_first_done=True), loaded.history)


def held_times(issues: DataFrame, history: DataFrame, end: _dt.datetime) -> DataFrame:
    """Per person and month: how many unfinished issues they held before ``end`` (storage time), and for how long.

    People are told apart by key.  Issues without an assignee are held by ``__NULL__``.
    """
    upto, next_month = F.lit(end).cast("timestamp_ntz"), F.add_months("month", 1).cast("timestamp_ntz")
    segments = (
        asof_segments(history, ["assignee", "status_category"]).join(issues.select(*KEY), KEY, "left_semi")
        .where(F.col("status_category").isin("new", "indeterminate", "undefined"))
        .withColumn("until", F.least("valid_to", upto)).where("valid_from < until")
    )
    months = F.sequence(F.trunc("valid_from", "month"), F.trunc(F.col("until") - F.expr("INTERVAL '0.000001' SECOND"), "month"), F.expr("INTERVAL 1 MONTH"))
    held = (
        segments.withColumn("month", F.explode(months))
        .withColumn("from", F.greatest("valid_from", F.col("month").cast("timestamp_ntz"))).withColumn("to", F.least("until", next_month))
        .withColumn("person", F.coalesce("assignee:id", F.lit(NULL_GROUP)))
    )
    label = F.when(F.col("person") == NULL_GROUP, NULL_GROUP).otherwise(F.max("assignee"))
    return held.groupBy("instance_id", "person", "month").agg(
        label.alias("label"), F.count_distinct("issue_id").alias("issues"), F.sum(_seconds("`from`", "`to`").cast("decimal(28,6)")).cast("double").alias("held_sec")
    ).select("instance_id", F.col("person").alias("assignee_key"), "month", "label", "issues", "held_sec")


def assignee_workload(spark: SparkSession, root: str) -> DataFrame:
    """Unfinished issues and the time they were held, per past assignee and month up to October 2026."""
    loaded = Landing(spark, root).backfill
    return held_times(loaded.chart_issues(RUNS[0]), loaded.history, _dt.datetime(2026, 10, 1))


def hourly_sync_tables(spark: SparkSession, root: str) -> DataFrame:
    """The issues, values, changes and history that the hourly load leaves, as one table of cells."""
    folder = new_state_folder(spark, "hourly")
    hourly_sync(spark, root, folder, complete=True)
    state = SyncState(spark, folder)
    tables = state.tables(state.latest())
    order = F.row_number().over(Window.partitionBy(*KEY, "field_id").orderBy("valid_from")) - 1
    cells = {
        "issues": {"item": "issue_key", "at": "updated_at", "val_str": "status_name", "val_id": "assignee_user_key"},
        "values": {"item": "field_id", "seq": "val_seq", "at": "val_date", "val_str": "val_str", "val_num": "val_num", "val_id": "val_id"},
        "changes": {
            "item": "history_id", "seq": "item_seq", "field_id": "field_id", "at": "changed_at",
            "old_str": "from_str", "val_str": "to_str", "val_id": "to_id",
        },
        "history": {"item": "field_id", "seq": "seq", "at": "valid_from", "until": "valid_to", "val_str": "val_str", "val_id": "val_id"},
    }
    types = {
        "item": "string", "seq": "int", "field_id": "string", "at": "timestamp_ntz", "until": "string",
        "old_str": "string", "val_str": "string", "val_num": "double", "val_id": "string",
    }
    tables["history"] = history_as_text(tables["history"].withColumn("mismatch", F.lit(False))).withColumn("seq", order)
    out = None
    for name, columns in cells.items():
        missing = {"seq": F.lit(0)}
        part = tables[name].select(
            F.lit(name).alias("table_name"), *KEY,
            *[(F.col(columns[c]) if c in columns else missing.get(c, F.lit(None))).cast(t).alias(c) for c, t in types.items()],
        )
        out = part if out is None else out.unionByName(part)
    return out
