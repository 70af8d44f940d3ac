"""Landed inputs and the tables a load derives from them.

``Landing`` reads the landed tables of one root folder with declared schemas
and exposes the derived documents and catalogs.  ``LoadedTables`` is the load
of a set of landed payloads into the issue, value, change, history and raw
tables, as plain DataFrames (nothing is collected and nothing is written; see
``issuelake.sources.sinks`` for persistence).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelake.operators.catalog import (
    classify_fields,
    current_catalog,
    detect_catalog_drift,
    first_fetch,
    latest_fetch,
    project_rows,
    scan_field_catalog,
    scan_project_lookup,
    scan_status_lookup,
    with_synthetic_fields,
)
from issuelake.operators.changelog import flatten_changelog, resolve_changelog_fields, stitch_changelog
from issuelake.operators.documents import (
    accepted_versions,
    latest_valid_versions,
    latest_versions,
    with_validation,
)
from issuelake.operators.history import first_done_at, rebuild_field_history
from issuelake.operators.issues import project_issue_columns, resolve_status_category
from issuelake.operators.reconcile import apply_delete_verdicts, classify_missing_issues, find_missing_issues
from issuelake.operators.values import shred_field_values
from issuelake.session import at_once, empty_table, materialize
from issuelake.sources.landed import LANDED_SCHEMAS, landed_files, read_landed
from issuelake.sources.payloads import explode_documents


class Landing:
    """Landed tables under ``root``, optionally restricted to payloads landed in ``[landed_from, landed_before)``."""

    def __init__(
        self, spark: SparkSession, root: str, zone: str = "+09:00",
        landed_from: _dt.datetime | None = None, landed_before: _dt.datetime | None = None,
        payloads: DataFrame | None = None, only_project: str | None = None,
    ):
        """``payloads``, when given, replaces the landed issue payloads (a stream's micro-batch).

        ``only_project`` is a project key: with it, no other project counts as enabled.
        """
        self.only_project = only_project
        self.spark = spark
        self._part_of: tuple[Landing, Callable[[DataFrame], DataFrame]] | None = None
        self._given_payloads = payloads
        self.root = root
        self.zone = zone
        self.landed_from = landed_from
        self.landed_before = landed_before

    def table(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.root, name)

    def _window(self, df: DataFrame) -> DataFrame:
        if self.landed_from is not None:
            df = df.filter(F.col("landed_at") >= F.lit(self.landed_from).cast("timestamp_ntz"))
        if self.landed_before is not None:
            df = df.filter(F.col("landed_at") < F.lit(self.landed_before).cast("timestamp_ntz"))
        return df

    def restricted(self, landed_from=None, landed_before=None) -> "Landing":
        """The part of this landing that landed in ``[landed_from, landed_before)``."""
        limits = Landing(self.spark, self.root, self.zone, landed_from, landed_before)
        return self.part(limits._window)

    def part(self, keep: Callable[[DataFrame], DataFrame]) -> "Landing":
        """This landing with the payloads that ``keep`` leaves.

        ``keep`` goes by ``instance_id``, ``source_file``, ``line_no`` and ``landed_at``, which documents have, too.  So all
        parts share the documents of this landing, which are parsed and validated once.
        """
        other = self.with_payloads(keep(self.payloads))
        other._part_of = self, keep
        return other

    def with_payloads(self, payloads: DataFrame) -> "Landing":
        """This landing with other issue payloads."""
        return Landing(self.spark, self.root, self.zone, payloads=payloads, only_project=self.only_project)

    def with_pages(self, pages: DataFrame) -> "Landing":
        """This landing with other change-log pages."""
        other = copy(self)
        other.pages = pages
        return other

    @property
    def is_whole(self) -> bool:
        """Whether this is all that has landed, without a time limit."""
        return self._given_payloads is None and self.landed_from is None and self.landed_before is None

    def unopened(self, known: DataFrame) -> tuple["Landing", DataFrame]:
        """This landing without the storage files in ``known``, which aren't opened, and the files that remain.

        A landing limited in time, or with given payloads, comes back as it is, as its files aren't read as a whole.
        """
        if not self.is_whole:
            return self, known.limit(0)
        same = ["path", "length", "modified"]
        listed = landed_files(self.spark, self.root, "issue_payloads")
        new = listed.join(known, same, "left_anti")
        found = listed.join(known.select(*same, F.lit(True).alias("known")).distinct(), same, "left").select("path", "known").collect()
        paths = [r.path for r in found if not r.known]
        if paths and len(paths) == len(found):
            return self, new
        none = empty_table(self.spark, LANDED_SCHEMAS["issue_payloads"])
        return self.with_payloads(read_landed(self.spark, self.root, "issue_payloads", paths) if paths else none), new

    @cached_property
    def payloads(self) -> DataFrame:
        if self._given_payloads is not None:
            return self._window(self._given_payloads)
        return self._window(self.table("issue_payloads"))

    @cached_property
    def pages(self) -> DataFrame:
        return self.table("changelog_pages")

    @cached_property
    def field_defs(self) -> DataFrame:
        return self.table("field_defs")

    @cached_property
    def project_list(self) -> DataFrame:
        return self.table("project_list")

    @cached_property
    def docs(self) -> DataFrame:
        return explode_documents(self.payloads, self.zone).drop("payload")

    @cached_property
    def catalog(self) -> DataFrame:
        """Classified fields of each instance's latest fetch."""
        return current_catalog(self.field_defs)

    @cached_property
    def catalog_names(self) -> DataFrame:
        """Latest fetch ids and names as given, for change-log field resolution."""
        return latest_fetch(self.field_defs).select("instance_id", F.col("id").alias("field_id"), F.col("name").alias("field_name"))

    @cached_property
    def validated(self) -> DataFrame:
        """All documents with the reasons that speak against loading them."""
        if self._part_of is not None:
            whole, keep = self._part_of
            return keep(whole.validated)
        return materialize(self._checked)

    @property
    def _checked(self) -> DataFrame:
        """As ``validated``, but not kept for other steps."""
        lines = self.payloads
        # A landed file is often a single row group, which one task would parse alone.  Few files would leave cores idle.
        if len(lines.inputFiles()) < self.spark.sparkContext.defaultParallelism:
            lines = lines.repartition("source_file", "line_no")
        return with_validation(explode_documents(lines, self.zone), self.catalog, self.zone)

    @cached_property
    def statuses(self) -> DataFrame:
        return scan_status_lookup(self.table("status_list"))

    @cached_property
    def projects(self) -> DataFrame:
        return scan_project_lookup(self.project_list)

    @cached_property
    def enabled_projects(self) -> DataFrame:
        chosen = F.lit(True) if self.only_project is None else F.col("project_key") == self.only_project
        return self.projects.filter(F.col("is_enabled") & chosen).select("instance_id", "project_id")

    @cached_property
    def drift(self) -> DataFrame:
        """Requests for full resyncs after catalog changes between the first and last fetch, with the time of the latter."""
        fields = [
            classify_fields(with_synthetic_fields(scan_field_catalog(fetch(self.field_defs)))) for fetch in (first_fetch, latest_fetch)
        ]
        listings = [project_rows(fetch(self.project_list, "listed_at")) for fetch in (first_fetch, latest_fetch)]
        found_at = None
        for reason, table, at in (("value_kind", self.field_defs, "fetched_at"), ("project_key", self.project_list, "listed_at")):
            part = table.groupBy("instance_id").agg(F.max(at).alias("found_at")).withColumn("reason", F.lit(reason))
            found_at = part if found_at is None else found_at.unionByName(part)
        return detect_catalog_drift(*fields, *listings).join(F.broadcast(found_at), ["instance_id", "reason"])

    @cached_property
    def versions(self) -> DataFrame:
        """Latest version per issue among documents with id and parseable update time."""
        # Most reports need no other documents, so not all of them are stored for it.
        stored = self._part_of is not None or "validated" in vars(self)
        return materialize(latest_versions(self.validated if stored else self._checked))

    @cached_property
    def accepted(self) -> DataFrame:
        """Latest version per issue, when it passes every check."""
        return self.versions.filter(F.size("reasons") == 0)

    @cached_property
    def current_valid(self) -> DataFrame:
        """Latest document per issue among those passing the basic checks."""
        return materialize(latest_valid_versions(self.validated))

    def load(self, current: DataFrame | None = None) -> "LoadedTables":
        return LoadedTables(self, self.accepted if current is None else current)

    @cached_property
    def backfill(self) -> "LoadedTables":
        return self.load()


class LoadedTables:
    """The tables one load writes, derived from chosen current documents."""

    def __init__(self, landing: Landing, current: DataFrame):
        self.landing = landing
        self.current = current

    @cached_property
    def issue_columns(self) -> DataFrame:
        cols = project_issue_columns(self.current, self.landing.zone)
        return materialize(resolve_status_category(cols, self.landing.statuses))

    @cached_property
    def values(self) -> DataFrame:
        return materialize(shred_field_values(self.current, self.landing.catalog, self.landing.zone))

    @cached_property
    def stitched(self):
        return stitch_changelog(self.current, self.landing.pages, self.landing.zone)

    @cached_property
    def histories(self) -> DataFrame:
        return materialize(self.stitched[0])

    @cached_property
    def completeness(self) -> DataFrame:
        return self.stitched[1]

    @cached_property
    def changes(self) -> DataFrame:
        """Flattened change items with resolved ``field_id``."""
        return materialize(
            resolve_changelog_fields(flatten_changelog(self.histories, self.landing.zone), self.landing.catalog_names)
        )

    @cached_property
    def history(self) -> DataFrame:
        """Field and status-category intervals (``valid_to`` a timestamp), with a ``mismatch`` flag."""
        issues, changes, values = at_once(self.landing.spark, lambda: self.issue_columns, lambda: self.changes, lambda: self.values)
        return materialize(rebuild_field_history(issues, changes, values, self.landing.catalog, self.landing.statuses))

    @cached_property
    def issues(self) -> DataFrame:
        """Issue rows with ``first_done_at`` from the rebuilt history."""
        return first_done_at(self.issue_columns, self.history).withColumn(
            "deleted_at", F.lit(None).cast("timestamp_ntz")
        ).withColumn("delete_reason", F.lit(None).cast("string"))

    def verdicts(self, allowed: str = "enabled") -> DataFrame:
        """Delete and move verdicts of stored issues against the live listing.

        ``allowed`` is ``enabled`` (enabled projects of the latest listing) or
        ``known`` (every project ever listed).
        """
        land = self.landing
        missing = find_missing_issues(self.issue_columns, land.table("live_listings"), land.projects)
        if allowed == "known":
            allowed_df = land.project_list.select("instance_id", F.col("id").alias("project_id"))
        else:
            allowed_df = land.enabled_projects
        return classify_missing_issues(missing, land.table("issue_lookups"), allowed_df)

    def reconciled_issues(self, now, with_first_done: bool = False) -> DataFrame:
        base = self.issues if with_first_done else self.issue_columns
        return apply_delete_verdicts(base, self.verdicts("enabled"), now)

    def chart_issues(self, now, with_first_done: bool = False) -> DataFrame:
        """Undeleted issues of enabled projects after applying the daily verdicts."""
        return (
            self.reconciled_issues(now, with_first_done)
            .filter(F.col("deleted_at").isNull())
            .join(F.broadcast(self.landing.enabled_projects), ["instance_id", "project_id"], "left_semi")
        )
