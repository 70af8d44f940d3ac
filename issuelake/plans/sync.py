"""Incremental loads: hourly batches, their replay, reruns and watermarks.

A load batch is every payload landed in one hour.  For each enabled project a
batch keeps the documents updated at or after the project's watermark
(floored to the minute), takes each issue's newest version, drops a version
older than the stored one, rejects whole issues with a bad value, skips
issues whose document equals the stored one and writes the rest.  After a
batch the project's watermark becomes the newest written ``updated_at``
minus five minutes (unchanged when nothing was written).

Replaying many batches in turn would run one Spark job per hour of landings.
Instead the whole sequence is solved at once.  Given every project's
watermark before every batch, each issue's outcome in each batch follows
from window functions over that issue's versions in batch order (the stored
version is the running maximum of accepted versions).  The watermarks in
turn follow from what each batch would write of each project if no watermark
held it back: one walk through a project's batches moves its watermark where
the newest of that passes it.  The two steps are iterated from "no watermark"
until the watermarks stop changing.  A batch's watermark depends only on earlier
batches, so the fixed point is unique and equals the batch-by-batch result.
Round k settles the first k batches at least.  As a walk carries a watermark
through all batches, another round is needed only where a version that was held
back would have made a later one of the same issue stale or unchanged, so a few
rounds suffice however many batches there are.  Every round is a shuffle on the
issue key plus a walk over one row per project and batch.

A run may also meet failed projects and requests for full resyncs (``Events``).  A failing project's
documents stay out of the batch, and its next successful batch takes all that has landed for it so far.

Stored state lives in a state folder (``issuelake.plans.state``).  A run opens only landed files that no
run has loaded, writes only the buckets of the issues it touches, and is invisible until it is whole.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuelake.constants import WATERMARK_OVERLAP_MINUTES
from issuelake.operators.changelog import CHANGE_COLUMNS, flatten_changelog, page_histories, resolve_changelog_fields
from issuelake.operators.documents import quarantine_payloads
from issuelake.operators.history import HISTORY_SCHEMA, first_done_at
from issuelake.operators.load import EPOCH, advance_watermarks, floor_minute, payload_hash, table_row_counts
from issuelake.operators.merge import merge_changelog, merge_issues, refresh_history, replace_field_values
from issuelake.operators.issues import project_issue_columns, resolve_status_category
from issuelake.operators.values import VALUE_COLUMNS, shred_field_values
from issuelake.functions import vget, vstr
from issuelake.plans.state import DATA_TABLES, LANDED_FILE, SyncState
from issuelake.plans.store import Landing, LoadedTables
from issuelake.session import at_once, empty_table, materialize, work_dir
from issuelake.sources.sinks import archive_raw_payloads

KEY = ["instance_id", "issue_id"]
PKEY = ["instance_id", "project_id"]
LOCATOR = ["source_file", "line_no", "doc_pos"]
# Batch stamp of the stored version when a run starts from existing tables.
STORED_BATCH = _dt.datetime(1900, 1, 1)

SUMMARY_COLUMNS = (
    "instance_id", "project_id", "fetched", "upserted", "skipped", "parse_failures",
    "changelog_truncated", "max_updated",
)
SUMMARY_SCHEMA = (
    "instance_id int, project_id string, fetched long, upserted long, skipped long, parse_failures long, "
    "changelog_truncated long, max_updated timestamp_ntz"
)


def batch_of(landed_at: F.Column) -> F.Column:
    """The hourly batch a landed row belongs to: its landing time truncated to the hour (NTZ)."""
    return F.concat(F.date_format(landed_at, "yyyy-MM-dd HH"), F.lit(":00:00")).cast("timestamp_ntz")


def candidate_versions(land: Landing) -> DataFrame:
    """Slim rows of every document a load may take: enabled projects, with id, project and update time.

    One row per distinct document (identical re-landed rows collapse) with its
    batch, validity, content hash and whether its change log stays short of
    ``changelog.total`` after adding supplementary pages.  The JSON itself is
    not carried; ``source_file``, ``line_no`` and ``doc_pos`` locate it.
    """
    v = land.validated.filter(
        F.col("issue_id").isNotNull() & (F.col("issue_id") != "") & F.col("project_id").isNotNull()
        & F.col("updated_at").isNotNull()
    ).join(F.broadcast(land.enabled_projects), PKEY, "left_semi")
    # What is needed of each document is taken from it first, so that no document is shuffled.
    no_entries = F.array().cast("array<struct<id:string>>")
    v = v.withColumn("_inline", F.coalesce(vget("doc", "$.changelog.histories", "array<struct<id:string>>"), no_entries)).select(
        *KEY, "project_id", batch_of(F.col("landed_at")).alias("batch"), "updated_at", "landed_at", *LOCATOR,
        (F.size("reasons") == 0).alias("ok"),
        payload_hash().alias("payload_hash"),
        F.array_distinct(F.filter(F.transform("_inline", lambda h: F.nullif(h["id"], F.lit(""))), lambda x: x.isNotNull())).alias("_inline_ids"),
        F.coalesce(vget("doc", "$.changelog.total", "int"), F.size("_inline")).alias("_total"),
    ).dropDuplicates(LOCATOR)
    page_ids = page_histories(land.pages, land.zone).groupBy(*KEY).agg(F.collect_set("history_id").alias("_page_ids"))
    ids = F.array_union("_inline_ids", F.coalesce(F.col("_page_ids"), F.array().cast("array<string>")))
    c = v.join(page_ids, KEY, "left").withColumn("truncated", F.size(ids) < F.col("_total")).drop("_inline_ids", "_page_ids", "_total")
    return materialize(c)


#: A document version as a value whose order decides which one is newest.
VERSION = ["updated_at", "landed_at", *LOCATOR, "project_id", "ok", "payload_hash", "truncated"]


@dataclass(frozen=True)
class Events:
    """Failed projects and full resyncs by batch, each with the columns instance_id, project_id and batch.

    Documents of batches up to ``loaded`` were loaded by earlier runs; only resyncs take them again.
    """

    failures: DataFrame
    resyncs: DataFrame
    loaded: _dt.datetime | None = None


def recovery_events(
    failures: DataFrame, requests: DataFrame, first: _dt.datetime, last: _dt.datetime, loaded: _dt.datetime | None = None
) -> Events:
    """The failures and resyncs of hourly batches from ``first`` to ``last``.

    A project is resynced in the first batch without a failure after one with a failure or at a request.
    """
    within = F.col("batch").between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz"))
    failed = materialize(failures.select(*PKEY, "batch").where(within).distinct())
    after = failed.select(*PKEY, F.timestamp_add("HOUR", F.lit(1), F.col("batch")).alias("batch"))
    due = after.unionByName(requests.select(*PKEY, "batch")).where(within).distinct()
    return Events(failed, materialize(due.join(failed, PKEY + ["batch"], "left_anti")), loaded)


def _newest_versions(cands: DataFrame, since: DataFrame | None, events: Events | None) -> DataFrame:
    """The version ``v`` that each batch takes of each issue, and whether a resync forces it to be written.

    Where the watermark holds back all versions, ``v`` is the newest of them and ``taken`` is false.
    """
    version, taken = F.struct(*VERSION), F.lit(True)
    if since is not None:
        cands = cands.join(since, PKEY + ["batch"], "left")
        taken = F.col("updated_at") >= F.coalesce(floor_minute(F.col("since")), F.lit(EPOCH).cast("timestamp_ntz"))
    if events is None:
        newest = cands.groupBy(*KEY, "batch").agg(F.max(F.struct(taken.alias("taken"), version.alias("v"))).alias("p"))
        return newest.select(*KEY, "batch", "p.v", F.lit(False).alias("forced"), "p.taken")
    place = [*KEY, "project_id"]
    hourly = cands.groupBy(*place, "batch").agg(F.max(F.when(taken, version)).alias("own"), F.max(version).alias("seen"))
    # One row for each issue and resync of its project stands for all documents landed so far.
    again = (
        hourly.groupBy(*place).agg(F.min("batch").alias("_first")).join(events.resyncs, PKEY)
        .filter(F.col("batch") >= F.col("_first")).select(*place, "batch", F.lit(True).alias("_again"))
    )
    so_far = Window.partitionBy(*place).orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    new = F.lit(True) if events.loaded is None else F.col("batch") > F.lit(events.loaded).cast("timestamp_ntz")
    forced = F.col("_again").isNotNull()
    picks = (
        hourly.join(again, [*place, "batch"], "full_outer")
        .join(events.failures.withColumn("_failed", F.lit(True)), PKEY + ["batch"], "left")
        .select(
            *KEY, "batch", forced.alias("forced"), (forced | F.col("own").isNotNull()).alias("taken"),
            F.when(forced, F.max("seen").over(so_far)).when(new & F.col("_failed").isNull(), F.coalesce("own", "seen")).alias("v"),
        )
        .filter(F.col("v").isNotNull())
    )
    return picks.groupBy(*KEY, "batch").agg(F.max(F.struct("taken", "v", "forced")).alias("p")).select(
        *KEY, "batch", "p.v", "p.forced", "p.taken"
    )


def _outcomes(cands: DataFrame, since: DataFrame | None, stored: DataFrame | None, events: Events | None) -> DataFrame:
    """Outcome of the version that each batch takes of each issue, given the watermarks ``since`` (None: no filter).

    A version that isn't ``taken`` has the outcome that it would have if it were.
    """
    newest = _newest_versions(cands, since, events).select(*KEY, "batch", "v.*", "forced", "taken").withColumn("_stored", F.lit(False))
    if stored is not None:
        s = stored.select(
            *KEY, F.lit(STORED_BATCH).cast("timestamp_ntz").alias("batch"), "project_id", "updated_at", "payload_hash",
            F.lit(True).alias("ok"), F.lit(True).alias("taken"), F.lit(True).alias("_stored"),
        )
        newest = newest.unionByName(s, allowMissingColumns=True)
    before = Window.partitionBy(*KEY).orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    prev_max = F.max(F.when(F.col("taken") & F.col("ok"), F.col("updated_at"))).over(before)
    o = newest.withColumn("stale", F.coalesce(F.col("updated_at") < prev_max, F.lit(False)))
    o = o.withColumn(
        "stored_hash",
        F.last(F.when(F.col("taken") & F.col("ok") & ~F.col("stale"), F.col("payload_hash")), ignorenulls=True).over(before),
    )
    status = (
        F.when(F.col("stale"), "stale")
        .when(~F.col("ok"), "failed")
        .when(F.col("stored_hash").isNull(), "new")
        .when((F.col("payload_hash") == F.col("stored_hash")) & ~F.col("forced"), "unchanged")
        .otherwise("changed")
    )
    return o.filter(~F.col("_stored")).withColumn("status", status).drop("_stored", "stored_hash")


def _newest_written(outcomes: DataFrame) -> DataFrame:
    """The newest update that each batch wrote of each project."""
    return outcomes.filter(F.col("status").isin("new", "changed")).groupBy(*PKEY, "batch").agg(F.max("updated_at").alias("_newest"))


def _moved(newest: F.Column) -> F.Column:
    """The watermark after a batch whose newest written update is ``newest``."""
    return F.timestamp_add("MINUTE", F.lit(-WATERMARK_OVERLAP_MINUTES), newest)


def _watermarks(cands: DataFrame, outcomes: DataFrame, start: DataFrame | None) -> DataFrame:
    """Watermark of each project before each of its batches, from what each batch writes or would write without one.

    The walk takes a project's batches in order.  It has one entry for each, so all entries of a project fit one row.
    """
    newest = outcomes.filter(F.col("status").isin("new", "changed")).groupBy(*PKEY, "batch").agg(
        F.max("updated_at").alias("newest"), F.max(F.when(F.col("forced"), F.col("updated_at"))).alias("forced")
    )
    hours = cands.select(*PKEY, "batch").distinct().join(newest, PKEY + ["batch"], "full_outer")

    def mark(since):  # with the earliest update that it lets through
        return F.struct(since.alias("since"), F.coalesce(floor_minute(since), F.lit(EPOCH).cast("timestamp_ntz")).alias("lets"))

    walks = hours.groupBy(*PKEY).agg(F.array_sort(F.collect_list(F.struct(
        "batch", "newest", mark(_moved(F.col("newest"))).alias("after"), "forced", mark(_moved(F.col("forced"))).alias("after_forced"),
    ))).alias("hours"))
    if start is not None:
        walks = walks.join(F.broadcast(start.select(*PKEY, F.col("last_synced_updated_at").alias("_start"))), PKEY, "left")
    else:
        walks = walks.withColumn("_start", F.lit(None).cast("timestamp_ntz"))
    none = F.array().cast("array<struct<batch:timestamp_ntz,since:timestamp_ntz>>")

    def step(walk, hour):
        now = walk["now"]
        after = F.when(hour["newest"] >= now["lets"], hour["after"]).when(hour["forced"].isNotNull(), hour["after_forced"]).otherwise(now)
        before = F.struct(hour["batch"].alias("batch"), now["since"].alias("since"))
        return F.struct(after.alias("now"), F.concat(walk["marks"], F.array(before)).alias("marks"))

    marks = F.aggregate("hours", F.struct(mark(F.col("_start")).alias("now"), none.alias("marks")), step, lambda walk: walk["marks"])
    return walks.select(*PKEY, F.explode(marks).alias("m")).select(*PKEY, "m.batch", "m.since")


def replay_outcomes(
    cands: DataFrame, stored: DataFrame | None = None, start: DataFrame | None = None, events: Events | None = None,
    by_watermark: bool = True,
) -> DataFrame:
    """Solve a sequence of batches at once: the outcome of each issue in each batch.

    ``stored`` has the stored version per issue (instance_id, issue_id, project_id, updated_at,
    payload_hash); ``start`` the watermark per project before the first batch.  Without ``by_watermark``
    a batch takes all its documents, however old.  Returns one row per issue and batch that takes a
    version of it, with ``status`` new, changed, unchanged, failed (rejected) or stale (older than the
    stored version).
    """
    if not by_watermark:
        return materialize(_outcomes(cands, None, stored, events).drop("taken"))
    since = cands.select(*PKEY, "batch").distinct()
    if start is not None:
        since = since.join(F.broadcast(start.select(*PKEY, F.col("last_synced_updated_at").alias("since"))), PKEY, "left")
    else:
        since = since.withColumn("since", F.lit(None).cast("timestamp_ntz"))
    since = materialize(since)
    while True:  # each round settles one more batch of every project at least
        out = _outcomes(cands, since, stored, events)
        nxt = materialize(_watermarks(cands, out, start))
        moved = nxt.alias("n").join(since.alias("o"), PKEY + ["batch"], "full_outer").filter(
            ~F.col("n.since").eqNullSafe(F.col("o.since"))
        )
        if moved.isEmpty():
            return materialize(out.filter("taken").drop("taken"))
        since = nxt


def load_summary(cands: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per enabled project with any document: fetched, upserted, skipped, rejected, truncated and newest written update."""
    projects = cands.select(*PKEY).distinct()
    o = outcomes.filter(F.col("status") != "stale")
    up = F.col("status").isin("new", "changed")
    agg = o.groupBy(*PKEY).agg(
        F.count("*").alias("fetched"),
        F.count_if(up).alias("upserted"),
        F.count_if(F.col("status") == "unchanged").alias("skipped"),
        F.count_if(F.col("status") == "failed").alias("parse_failures"),
        F.count_if(up & F.col("truncated")).alias("changelog_truncated"),
        F.max(F.when(up, F.col("updated_at"))).alias("max_updated"),
    )
    j = projects.join(agg, PKEY, "left")
    return j.select(
        *PKEY,
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("fetched", "upserted", "skipped", "parse_failures", "changelog_truncated")],
        "max_updated",
    )


def _accumulated_changes(land: Landing, written_docs: DataFrame) -> DataFrame:
    """Change items of every written version merged in batch order.

    Per (issue, history id, item position): author and time from the first
    written version holding it, field and from/to values from the last.
    Supplementary page entries fill history ids a version lacks inline.
    """
    inline = written_docs.select(
        *KEY, "_ver",
        F.explode(F.coalesce(vget("doc", "$.changelog.histories", "array<variant>"), F.array())).alias("h"),
    ).select(*KEY, "_ver", F.nullif(vstr("h", "$.id"), F.lit("")).alias("history_id"), "h")
    vers = written_docs.select(*KEY, "_ver")
    extra = (
        page_histories(land.pages, land.zone).join(vers, KEY)
        .join(inline.select(*KEY, "_ver", "history_id"), KEY + ["_ver", "history_id"], "left_anti")
        .select(*KEY, "_ver", "history_id", "h")
    )
    flat = flatten_changelog(inline.unionByName(extra), land.zone, keep=("_ver",))
    first_cols = ["author_user_key", "author_display_name", "changed_at"]
    last_cols = [c for c in flat.columns if c not in KEY + ["_ver", "history_id", "item_seq"] + first_cols]
    merged = flat.groupBy(*KEY, "history_id", "item_seq").agg(
        F.min_by(F.struct(*first_cols), "_ver").alias("_f"),
        F.max_by(F.struct(*last_cols), "_ver").alias("_l"),
    ).select(*KEY, "history_id", "item_seq", "_f.*", "_l.*")
    return resolve_changelog_fields(merged, land.catalog_names)


def empty_tables(spark: SparkSession, like: dict) -> dict:
    """Empty tables with the schemas of ``like``."""
    return {n: empty_table(spark, df.schema) for n, df in like.items()}


def apply_outcomes(land: Landing, outcomes: DataFrame, stored: dict | None, now) -> dict:
    """The tables after merging the written versions of ``outcomes`` into ``stored`` (or into nothing)."""
    spark = land.spark
    # A resync may write the document again that is there already: the first time is enough.
    before = F.lag(F.struct(*LOCATOR)).over(Window.partitionBy(*KEY).orderBy("batch"))
    up = outcomes.filter(F.col("status").isin("new", "changed")).withColumn("_before", before).filter(
        F.col("_before").isNull() | (F.col("_before") != F.struct(*LOCATOR))
    )
    # Copies of a line go after the join, so that only written documents are sorted.
    chosen = up.select(*KEY, F.col("batch").alias("_ver"), *LOCATOR, "payload_hash").join(land.validated.drop(*KEY), LOCATOR)
    written = materialize(chosen.dropDuplicates([*LOCATOR, *KEY, "_ver"]))
    last = written.groupBy(*KEY).agg(F.max("_ver").alias("_ver"))
    current = written.join(last, KEY + ["_ver"], "left_semi").drop("_ver")
    batch = LoadedTables(land, current)
    changed = current.select(*KEY)
    touched = outcomes.filter(F.col("status") == "unchanged").select(*KEY).distinct().join(changed, KEY, "left_anti")
    columns = resolve_status_category(project_issue_columns(current, land.zone), land.statuses)
    b_issues = columns.withColumn("synced_at", F.lit(None).cast("timestamp_ntz")).withColumn(
        "deleted_at", F.lit(None).cast("timestamp_ntz")
    ).withColumn("delete_reason", F.lit(None).cast("string")).withColumn("first_done_at", F.lit(None).cast("timestamp_ntz"))
    b_values = shred_field_values(current, land.catalog, land.zone).select(*VALUE_COLUMNS)
    b_changes = _accumulated_changes(land, written).select(*CHANGE_COLUMNS, "field_id")
    b_raw = archive_raw_payloads(current, batch.stitched[0]).join(current.select(*KEY, F.col("payload_hash").alias("doc_hash")), KEY)
    if stored is None:
        stored = empty_tables(spark, {"issues": b_issues, "values": b_values, "changes": b_changes, "raw": b_raw})
        stored["history"] = empty_table(spark, HISTORY_SCHEMA)
    b_issues = b_issues.select(*stored["issues"].columns).unionByName(touched, allowMissingColumns=True)
    issues, values, changes = at_once(
        spark,
        lambda: materialize(merge_issues(stored["issues"], b_issues, touched, now)),
        lambda: materialize(replace_field_values(stored["values"], b_values, changed)),
        lambda: materialize(merge_changelog(stored["changes"], b_changes.select(*stored["changes"].columns))),
    )
    history = materialize(refresh_history(
        stored["history"], changed, issues, values, changes, land.catalog, land.statuses
    ).select(*stored["history"].columns))
    issues = first_done_at(issues, history).select(*stored["issues"].columns)
    raw = stored["raw"].join(changed, KEY, "left_anti").unionByName(b_raw.select(*stored["raw"].columns))
    return {"issues": issues, "values": values, "changes": changes, "history": history, "raw": raw}


def _stored_versions(tables: dict) -> DataFrame:
    return tables["issues"].select(*KEY, "project_id", "updated_at").join(
        tables["raw"].select(*KEY, F.col("doc_hash").alias("payload_hash")), KEY
    )


def sync(
    land: Landing, state: SyncState, rerun: bool = False, complete: bool = False, failures: DataFrame | None = None,
    requests: DataFrame | None = None, by_watermark: bool = True,
) -> DataFrame:
    """Load every landed file that the state doesn't hold (all of them again when ``rerun``); return the load summary.

    More files of an hour that was loaded already are loaded together with the others of that hour, from the
    state before it, so it doesn't matter how an hour's files are split among runs.  For that, the newest
    hour gets a version of its own, unless the landing is known to be ``complete``.

    ``failures`` and ``requests`` (instance_id, project_id, batch) name projects that fail in a batch and
    those that need a full resync from a batch on.  Without ``by_watermark``, documents are taken however
    old their update is.
    """
    spark = land.spark
    options = {"failures": failures, "requests": requests, "by_watermark": by_watermark}
    if rerun:
        base = next((v for v in state.versions() if v.version == state.latest()), None)
        return _load(land, land, state, base, state.files().limit(0), state.paths().limit(0), None, options)
    fresh, paths = land.unopened(state.paths())
    batch = batch_of(F.col("landed_at")).alias("batch")
    files = materialize(fresh.payloads.select(*LANDED_FILE, batch).distinct().join(state.files(), LANDED_FILE, "left_anti"))
    first, last = files.agg(F.min("batch"), F.max("batch")).first()
    versions = state.versions()
    if first is None and versions:
        return empty_table(spark, SUMMARY_SCHEMA)
    base = state.base_for(first) if first else None
    held = 0 if base is None else base.version
    if versions and held < versions[-1].version:  # an hour in parts: load again what came after the base
        fresh, _ = land.unopened(state.paths().where(F.col("version") <= held))
    known = state.files().where(F.col("version") <= held)
    todo = fresh.part(lambda rows: rows.join(known, LANDED_FILE, "left_anti")) if held else fresh
    if complete or first is None or todo.payloads.filter(batch_of(F.col("landed_at")) < F.lit(last).cast("timestamp_ntz")).isEmpty():
        return _load(land, todo, state, base, files, paths, last, options)
    newest = F.col("landed_at") >= F.lit(last).cast("timestamp_ntz")
    in_newest = F.col("batch") == F.lit(last).cast("timestamp_ntz")
    before = todo.part(lambda rows: rows.filter(~newest))
    end = before.payloads.agg(F.max(batch_of(F.col("landed_at")))).first()[0]
    summary = _load(land, before, state, base, files.filter(~in_newest), paths.limit(0), end, options)
    rest = _load(land, todo.part(lambda rows: rows.filter(newest)), state, state.versions()[-1], files.filter(in_newest), paths, last, options)
    sums = [F.sum(c).alias(c) for c in SUMMARY_COLUMNS[2:-1]]
    return summary.unionByName(rest).groupBy(*PKEY).agg(*sums, F.max("max_updated").alias("max_updated"))


def _load(
    land: Landing, todo: Landing, state: SyncState, base, files: DataFrame, paths: DataFrame, last: _dt.datetime | None, options: dict
) -> DataFrame:
    """Load the batches of ``todo`` up to ``last`` on top of the version ``base`` and commit the result."""
    spark, version = land.spark, None if base is None else base.version
    start = None if version is None else state.watermarks(version)
    events = None
    if last is not None:
        todo, events = _with_events(land, todo, start, None if base is None else base.last_batch, last, options)
    cands = candidate_versions(todo)
    stored = None
    if version is not None:  # only the buckets of the issues at hand are read
        stored = _stored_versions(state.tables(version, ("issues", "raw"), state.buckets_of(cands)))
    outcomes = replay_outcomes(cands, stored, start, events, options["by_watermark"])
    summary = materialize(load_summary(cands, outcomes))
    now = cands.agg(F.max("landed_at")).first()[0] or _dt.datetime(1970, 1, 1)
    touched = state.buckets_of(outcomes.filter(~F.col("status").isin("stale", "failed")))
    tables = {}
    if version is not None and outcomes.filter(F.col("status").isin("new", "changed")).isEmpty():
        if touched:  # a batch without news only shows in the issues that it confirms
            same = outcomes.filter(F.col("status") == "unchanged").select(*KEY).distinct()
            tables = {"issues": merge_issues(state.tables(version, ("issues",), touched)["issues"], same, same, now)}
    else:
        tables = apply_outcomes(todo, outcomes, None if version is None else state.tables(version, buckets=touched), now)
    rejected = quarantine_payloads(todo.validated)
    if version is not None:
        rejected = rejected.join(state.quarantine(version), LOCATOR, "left_anti")
    marks = _final_watermarks(land.enabled_projects, start, outcomes, events, now, last)
    state.commit(version, tables | {"quarantine": rejected}, touched, marks, files, paths, last or (base and base.last_batch))
    return summary


def _with_events(
    land: Landing, todo: Landing, start: DataFrame | None, loaded: _dt.datetime | None, last: _dt.datetime, options: dict
) -> tuple[Landing, Events | None]:
    """The failures and resyncs up to the batch ``last``, and ``todo`` with all landed documents if there is a resync."""
    if loaded is None and options["failures"] is None and options["requests"] is None:
        return todo, None
    nothing = empty_table(land.spark, "instance_id int, project_id string, batch timestamp_ntz")
    failures, requests = (nothing if options[x] is None else options[x] for x in ("failures", "requests"))
    if loaded is None:
        first = todo.payloads.agg(F.min(batch_of(F.col("landed_at")))).first()[0]
    else:
        first = loaded + _dt.timedelta(hours=1)
        flagged = start.filter("full_resync_requested").select(*PKEY, F.lit(first).cast("timestamp_ntz").alias("batch"))
        requests = requests.unionByName(flagged)
    if options["failures"] is None and options["requests"] is None and flagged.isEmpty():
        return todo, None
    events = recovery_events(failures, requests, first, last, loaded)
    if loaded is not None and not events.resyncs.isEmpty():
        upto = F.lit(last + _dt.timedelta(hours=1)).cast("timestamp_ntz")
        todo = land.part(lambda rows: rows.filter(F.col("landed_at") < upto))
    return todo, events


def _final_watermarks(
    projects: DataFrame, start: DataFrame | None, outcomes: DataFrame, events: Events | None, now: _dt.datetime, last: _dt.datetime | None
) -> DataFrame:
    """The watermark and status of each enabled project after the last batch; other projects keep theirs."""
    written = _newest_written(outcomes).groupBy(*PKEY).agg(F.max_by("_newest", "batch").alias("_last"))
    j = projects.join(written, PKEY, "left")
    if events is not None:
        at_end = events.failures.filter(F.col("batch") == F.lit(last).cast("timestamp_ntz")).select(*PKEY, F.lit(True).alias("_failed"))
        j = j.join(F.broadcast(at_end), PKEY, "left")
    else:
        j = j.withColumn("_failed", F.lit(None).cast("boolean"))
    if start is not None:
        j = j.join(start.select(*PKEY, F.col("last_synced_updated_at").alias("_old")), PKEY, "left")
    else:
        j = j.withColumn("_old", F.lit(None).cast("timestamp_ntz"))
    failed = F.col("_failed").isNotNull()
    marks = j.select(
        *PKEY, F.coalesce(_moved(F.col("_last")), "_old").alias("last_synced_updated_at"),
        F.lit(now).cast("timestamp_ntz").alias("last_run_at"), F.when(failed, "FAILED").otherwise("SUCCESS").alias("last_status"),
        failed.alias("full_resync_requested"),
    )
    return marks if start is None else start.join(projects, PKEY, "left_anti").select(*marks.columns).unionByName(marks)


def new_state_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for load state under the session's shared work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def hourly_sync(
    spark: SparkSession, root: str, state_folder: str | None = None, only_project: str | None = None, complete: bool = False
) -> DataFrame:
    """Load new landed payloads as hourly batches, in time order, into the state folder; return the summary.

    ``only_project`` is a project key to which the load is narrowed, as for a trial in its own folder.
    ``complete`` tells that no more files will land in the newest hour.
    """
    land = Landing(spark, root, only_project=only_project)
    state = SyncState(spark, state_folder or new_state_folder(spark, "hourly"))
    return sync(land, state, complete=complete).select(*SUMMARY_COLUMNS)


def hourly_sync_report(spark: SparkSession, root: str) -> DataFrame:
    """Summary of replaying every landed payload as hourly batches from empty tables."""
    return hourly_sync(spark, root, complete=True)


def table_row_counts_report(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the data tables after a first load and after rerunning the same batches on its output."""
    land = Landing(spark, root)
    state = SyncState(spark, new_state_folder(spark, "rerun"))
    sync(land, state, complete=True)
    first = state.tables(state.latest())
    sync(land, state, rerun=True)
    second = state.tables(state.latest())
    names = ("issues", "values", "changes", "history")
    return table_row_counts({n: first[n] for n in names}, {n: second[n] for n in names})


def incremental_refresh_report(spark: SparkSession, root: str) -> DataFrame:
    """Tables of payloads landed before 2026-09-01, then the batch landed after, applied twice.

    Returns per table the row counts after the first application and after
    repeating it; repeating a batch changes no data rows.
    """
    cutoff = _dt.datetime(2026, 9, 1)
    land = Landing(spark, root)
    state = SyncState(spark, new_state_folder(spark, "refresh"))
    sync(land.restricted(landed_before=cutoff), state, complete=True)
    batch = land.restricted(landed_from=cutoff)
    sync(batch, state, complete=True)
    first = state.tables(state.latest())
    sync(batch, state, rerun=True)
    second = state.tables(state.latest())
    return table_row_counts({n: first[n] for n in DATA_TABLES}, {n: second[n] for n in DATA_TABLES})


def run_groups(outcomes: DataFrame, gap_minutes: int = 15) -> DataFrame:
    """Number the runs of ``outcomes``: rows within ``gap_minutes`` of a run's first row belong to it.

    There is one time for each run and a few around it, so all of them fit one row.
    """
    starts = outcomes.select("run_at").distinct()
    seconds = F.unix_seconds(F.col("run_at").cast("timestamp"))
    # Walk through the times in order: one that is too far from the current run's first time begins the next run.
    times = starts.agg(F.array_sort(F.collect_list(F.struct(seconds.alias("at"), "run_at"))).alias("times"))
    none = F.array().cast("array<struct<run_at:timestamp_ntz,run_no:int,first:bigint>>")

    def numbered(runs, t):
        last = F.try_element_at(runs, F.lit(-1))
        same = F.coalesce(t["at"] <= last["first"] + 60 * gap_minutes, F.lit(False))
        return F.concat(runs, F.array(F.struct(
            t["run_at"].cast("timestamp_ntz").alias("run_at"),
            F.when(same, last["run_no"]).otherwise(F.coalesce(last["run_no"], F.lit(0)) + 1).alias("run_no"),
            F.when(same, last["first"]).otherwise(t["at"]).alias("first"),
        )))

    s = times.select(F.explode(F.aggregate("times", none, numbered)).alias("r")).select("r.run_at", "r.run_no")
    first = s.groupBy("run_no").agg(F.min("run_at").alias("run_start"))
    return outcomes.join(s.select("run_at", "run_no"), "run_at").join(first, "run_no")


def advance_watermarks_report(spark: SparkSession, root: str) -> DataFrame:
    """Watermarks after the recorded runs: run k writes what a full load of data landed before it keeps."""
    land = Landing(spark, root)
    outcomes = materialize(run_groups(land.table("load_outcomes")))
    runs = [r[0] for r in outcomes.select("run_no").distinct().orderBy("run_no").collect()]
    wm = None
    for run_no in runs:
        o = outcomes.filter(F.col("run_no") == run_no)
        start = o.agg(F.min("run_start")).first()[0]
        written = land.restricted(landed_before=start).backfill.issue_columns.select(*PKEY, "updated_at")
        wm = materialize(advance_watermarks(wm, written, o.select(*PKEY, "succeeded", "run_at")))
    return wm.select("instance_id", "project_id", "last_synced_updated_at", "last_run_at", "last_status", "full_resync_requested")
