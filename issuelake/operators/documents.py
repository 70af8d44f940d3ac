"""Validation and version choice of issue documents.

One bad value rejects the whole issue document and the load goes on.  The
checks run on every document, and the reasons are kept with it, so rejected
payloads can be reported and their raw text archived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuelake.constants import TIME_TRACKING_FIELDS
from issuelake.functions import bare_date, is_storage_time, vget, vstr
from issuelake.functions.variant import text_number, vtext
from issuelake.sources.payloads import latest_per_issue

REASONS = (
    "unparseable", "missing_id", "missing_key", "missing_project_id", "missing_created",
    "missing_updated", "bad_date", "bad_number", "history_missing_id", "history_missing_time",
)

#: What the checks read of each change-log entry.
HISTORY_ENTRIES = "array<struct<id:string,created:string>>"


def _blank(c: F.Column) -> F.Column:
    return F.nullif(c, F.lit("")).isNull()


def typed_eav_fields(catalog: DataFrame) -> DataFrame:
    """Per instance, a map from each EAV field that must parse as a number or date to its type.

    The map holds one entry per typed custom field of the instance's catalog,
    so it is bounded by the catalog, not by the data.
    """
    t = F.when(F.col("schema_type") == "array", F.col("schema_items")).otherwise(F.col("schema_type"))
    return (
        catalog.filter((F.col("storage_kind") == "EAV") & t.isin("number", "date", "datetime"))
        .groupBy("instance_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(
                F.col("field_id"),
                F.struct((F.col("schema_type") == "array").alias("is_array"), t.alias("t")),
            ))).alias("_typed")
        )
    )


def _bad_value(e: F.Column, t: F.Column, kind: str) -> F.Column:
    txt = vtext(e)
    present = e.isNotNull() & ~F.is_variant_null(e)
    if kind == "number":
        return present & (t == "number") & text_number(txt).isNull()
    return present & (
        ((t == "date") & bare_date(txt).isNull())
        | ((t == "datetime") & (F.coalesce(txt, F.lit("")) != "") & ~is_storage_time(txt))
    )


def with_validation(docs: DataFrame, catalog: DataFrame, zone: str = "+09:00") -> DataFrame:
    """Add ``reasons`` (sorted distinct rejection reasons) and ``basic_ok`` to documents.

    ``basic_ok`` holds for documents with id, key, project id, parseable
    created and updated, numeric time fields and histories that all carry an
    id and a time; ``reasons`` is empty when, in addition, resolution and due
    dates and every catalogued number or date value parse.  ``raw_text`` is the
    landed text of rejected documents, and NULL for others.
    """
    typed = typed_eav_fields(catalog)
    doc = F.col("doc")
    times = {"_created": "created", "_updated": "updated", "_resolved": "resolutiondate", "_due": "duedate"}
    # Columns of their own, as several checks use them.  Only the fields to check are kept of a document's many.
    d = docs.join(F.broadcast(typed), "instance_id", "left").withColumns({
        "_fields": F.map_filter(vget(doc, "$.fields", "map<string,variant>"), lambda k, v: F.map_contains_key("_typed", k)),
        "_histories": F.coalesce(
            vget(doc, "$.changelog.histories", HISTORY_ENTRIES), F.array().cast(HISTORY_ENTRIES)
        ),
        **{name: vstr(doc, f"$.fields.{field}") for name, field in times.items()},
    })

    def eav_bad(kind: str) -> F.Column:
        def per_entry(e):
            f = F.element_at(F.col("_typed"), e["key"])
            v = e["value"]
            elems = F.when(
                f["is_array"], F.coalesce(F.try_variant_get(v, "$", "array<variant>"), F.array())
            ).otherwise(F.array(v))
            return f.isNotNull() & F.exists(elems, lambda x: _bad_value(x, f["t"], kind))

        return F.coalesce(
            F.when(F.col("_typed").isNotNull(), F.exists(F.map_entries(F.col("_fields")), per_entry)), F.lit(False)
        )

    created, updated, resolved, due = (F.col(name) for name in times)
    bad_core_date = (~_blank(created) & ~is_storage_time(created)) | (
        ~_blank(updated) & ~is_storage_time(updated)
    )
    bad_other_date = (~_blank(resolved) & ~is_storage_time(resolved)) | (
        ~_blank(due) & bare_date(due).isNull()
    )

    def bad_time_field(fid: str) -> F.Column:
        v = vget(doc, f"$.fields.{fid}")
        return v.isNotNull() & ~F.is_variant_null(v) & text_number(vtext(v)).isNull()

    bad_time = F.lit(False)
    for fid in TIME_TRACKING_FIELDS:
        bad_time = bad_time | bad_time_field(fid)
    h_no_id = F.exists("_histories", lambda h: _blank(h["id"]))
    h_no_time = F.exists("_histories", lambda h: ~is_storage_time(h["created"]))

    checks = {
        "missing_id": _blank(vstr(doc, "$.id")),
        "missing_key": _blank(vstr(doc, "$.key")),
        "missing_project_id": _blank(vstr(doc, "$.fields.project.id")),
        "missing_created": _blank(created),
        "missing_updated": _blank(updated),
        "history_missing_id": F.col("_no_id"),
        "history_missing_time": F.col("_no_time"),
    }
    # Columns of their own, as both results below use them.
    d = d.withColumns({"_core_bad_date": bad_core_date, "_bad_time": bad_time, "_no_id": h_no_id, "_no_time": h_no_time})
    basic_ok = doc.isNotNull()
    for c in checks.values():
        basic_ok = basic_ok & ~c
    basic_ok = basic_ok & ~F.col("_core_bad_date") & ~F.col("_bad_time")
    tags = [F.when(doc.isNull(), F.lit("unparseable"))]
    for name, c in checks.items():
        tags.append(F.when(doc.isNotNull() & c, F.lit(name)))
    tags.append(
        F.when(doc.isNotNull() & (F.col("_core_bad_date") | bad_other_date | eav_bad("date")), F.lit("bad_date"))
    )
    tags.append(F.when(doc.isNotNull() & (F.col("_bad_time") | eav_bad("number")), F.lit("bad_number")))
    return (
        d.withColumn("reasons", F.array_sort(F.array_compact(F.array(*tags))))
        .withColumn("basic_ok", basic_ok)
        .withColumn("raw_text", F.when(F.size("reasons") > 0, F.col("payload")))
        .drop("_typed", "_fields", "_histories", *times, "_core_bad_date", "_bad_time", "_no_id", "_no_time", "payload")
    )


def quarantine_payloads(validated: DataFrame) -> DataFrame:
    """Every landed document the load must reject whole, with all its reasons.

    One row per distinct (source_file, line_no, doc_pos); identical repeated
    payload rows give one row.  ``raw_text`` is the landed line, character for character.
    """
    return (
        validated.filter(F.size("reasons") > 0)
        .select("instance_id", "source_file", "line_no", "doc_pos", "issue_id", "reasons", "raw_text")
        .dropDuplicates(["source_file", "line_no", "doc_pos"])
    )


def latest_versions(validated: DataFrame) -> DataFrame:
    """The version the load takes per issue: latest among documents with id and parseable updated."""
    return latest_per_issue(
        validated.filter(F.col("issue_id").isNotNull() & (F.col("issue_id") != "") & F.col("updated_at").isNotNull())
    )


def latest_valid_versions(validated: DataFrame) -> DataFrame:
    """The latest document per issue among those passing the basic checks."""
    return latest_per_issue(validated.filter("basic_ok"))


def accepted_versions(validated: DataFrame) -> DataFrame:
    """The latest version of each issue, kept only when it passes every check."""
    return latest_versions(validated).filter(F.size("reasons") == 0)


def latest_payload_per_issue(docs: DataFrame) -> DataFrame:
    """One version per issue among documents with id and parseable update time."""
    return latest_per_issue(
        docs.drop("doc", "raw_text").filter(F.col("issue_id").isNotNull() & F.col("updated_at").isNotNull())
    ).select(
        "instance_id", "issue_id", "project_id", "issue_key", "updated_at", "landed_at",
        "source_file", "line_no", "doc_pos",
    )
