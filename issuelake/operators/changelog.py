"""Change logs: stitching supplementary pages, flattening and field resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuelake.constants import CHANGE_ID_BYTES, CHANGE_TEXT_BYTES, NAME_BYTES
from issuelake.functions import normalize_text, to_storage_time, vget, vstr

KEY = ["instance_id", "issue_id"]


def page_histories(pages: DataFrame, zone: str = "+09:00") -> DataFrame:
    """History entries of supplementary change-log pages, latest landed copy per id.

    Entries without an id or a parseable time are left out.
    """
    entries = pages.select(
        "instance_id", "issue_id", "start_at", "landed_at",
        F.explode(vget(F.try_parse_json("payload"), "$.values", "array<variant>")).alias("h"),
    ).select(
        "instance_id", "issue_id", "start_at", "landed_at", "h",
        F.nullif(vstr("h", "$.id"), F.lit("")).alias("history_id"),
    ).filter(
        F.col("history_id").isNotNull() & to_storage_time(vstr("h", "$.created"), zone).isNotNull()
    )
    best = entries.groupBy("instance_id", "issue_id", "history_id").agg(
        F.max_by("h", F.struct("landed_at", "start_at")).alias("h")
    )
    return best


def stitch_changelog(current: DataFrame, pages: DataFrame, zone: str = "+09:00"):
    """Complete each current document's change log with supplementary page entries.

    Returns ``(histories, completeness)``: one row per (issue, history entry),
    inline copies winning over page copies, and one row per issue with
    ``inline_count``, ``added_count``, ``expected`` (``changelog.total``,
    default the inline count) and ``complete``.
    """
    inline = current.select(
        *KEY, F.posexplode(F.coalesce(vget("doc", "$.changelog.histories", "array<variant>"), F.array())).alias("pos", "h")
    ).select(*KEY, F.nullif(vstr("h", "$.id"), F.lit("")).alias("history_id"), "h", F.lit(True).alias("inline"))
    extra = (
        page_histories(pages, zone)
        .join(current.select(*KEY), KEY, "left_semi")
        .join(inline.select(*KEY, "history_id"), KEY + ["history_id"], "left_anti")
        .select(*KEY, "history_id", "h", F.lit(False).alias("inline"))
    )
    histories = inline.unionByName(extra)
    added = extra.groupBy(*KEY).agg(F.count_distinct("history_id").alias("added_count"))
    inline_count = F.coalesce(F.size(vget("doc", "$.changelog.histories", "array<variant>")), F.lit(0))
    base = current.select(
        *KEY,
        F.when(vget("doc", "$.changelog.histories", "array<variant>").isNull(), F.lit(0))
        .otherwise(inline_count).cast("int").alias("inline_count"),
        vget("doc", "$.changelog.total", "int").alias("_total"),
    )
    completeness = base.join(added, KEY, "left").select(
        *KEY,
        "inline_count",
        F.coalesce(F.col("added_count"), F.lit(0)).cast("int").alias("added_count"),
        F.coalesce(F.col("_total"), F.col("inline_count")).cast("int").alias("expected"),
    ).withColumn("complete", (F.col("inline_count") + F.col("added_count")) >= F.col("expected"))
    return histories, completeness


def flatten_changelog(histories: DataFrame, zone: str = "+09:00", keep: tuple = ()) -> DataFrame:
    """One row per change item with a non-empty field name.

    ``item_seq`` is the item's 0-based position within its entry, counted
    before empty-named items are dropped.  Texts are stripped and cut to their
    byte limits; ``field_name_raw`` and ``field_ref_raw`` keep the uncut texts
    for field resolution.  Columns named in ``keep`` are carried through.
    """
    items = histories.select(
        *KEY, *keep, "history_id", "h",
        F.posexplode(F.coalesce(vget("h", "$.items", "array<variant>"), F.array())).alias("item_seq", "it"),
    )
    author_key = F.coalesce(F.nullif(vstr("h", "$.author.key"), F.lit("")), vstr("h", "$.author.name"))
    raw_name = vstr("it", "$.field")
    return items.filter(raw_name.isNotNull() & (raw_name != "")).select(
        *KEY,
        *keep,
        "history_id",
        F.col("item_seq").cast("int").alias("item_seq"),
        normalize_text(author_key, NAME_BYTES).alias("author_user_key"),
        normalize_text(vstr("h", "$.author.displayName"), NAME_BYTES).alias("author_display_name"),
        to_storage_time(vstr("h", "$.created"), zone).alias("changed_at"),
        normalize_text(raw_name, NAME_BYTES).alias("field_name"),
        normalize_text(vstr("it", "$.fieldId"), NAME_BYTES).alias("field_ref"),
        normalize_text(vstr("it", "$.from"), CHANGE_ID_BYTES).alias("from_id"),
        normalize_text(vstr("it", "$.fromString"), CHANGE_TEXT_BYTES).alias("from_str"),
        normalize_text(vstr("it", "$.to"), CHANGE_ID_BYTES).alias("to_id"),
        normalize_text(vstr("it", "$.toString"), CHANGE_TEXT_BYTES).alias("to_str"),
        raw_name.alias("field_name_raw"),
        vstr("it", "$.fieldId").alias("field_ref_raw"),
    )


CHANGE_COLUMNS = (
    "instance_id", "issue_id", "history_id", "item_seq", "author_user_key", "author_display_name",
    "changed_at", "field_name", "field_ref", "from_id", "from_str", "to_id", "to_str",
)


def resolve_changelog_fields(changes: DataFrame, field_catalog: DataFrame) -> DataFrame:
    """Add ``field_id``: the item's field reference resolved against the catalog.

    First match of: ``field_ref`` is a catalogued id; ``field_name`` is a
    catalogued id; ``field_name`` is the name of exactly one catalogued field
    of the instance.  Otherwise NULL, and the row is kept.  Comparisons are
    exact on the uncut texts.  ``field_catalog`` has instance_id, field_id and
    the names as given.
    """
    ids = field_catalog.select("instance_id", "field_id").distinct()
    unique_names = (
        field_catalog.groupBy("instance_id", "field_name")
        .agg(F.count_distinct("field_id").alias("_n"), F.max("field_id").alias("_by_name"))
        .filter(F.col("_n") == 1)
        .select("instance_id", F.col("field_name").alias("field_name_raw"), "_by_name")
    )
    by_ref = ids.select("instance_id", F.col("field_id").alias("field_ref_raw"), F.col("field_id").alias("_by_ref"))
    by_name_id = ids.select(
        "instance_id", F.col("field_id").alias("field_name_raw"), F.col("field_id").alias("_by_name_id")
    )
    j = (
        changes.join(F.broadcast(by_ref), ["instance_id", "field_ref_raw"], "left")
        .join(F.broadcast(by_name_id), ["instance_id", "field_name_raw"], "left")
        .join(F.broadcast(unique_names), ["instance_id", "field_name_raw"], "left")
    )
    return j.withColumn("field_id", F.coalesce("_by_ref", "_by_name_id", "_by_name")).drop(
        "_by_ref", "_by_name_id", "_by_name"
    )


def unresolved_field_names(resolved: DataFrame) -> DataFrame:
    """Change-log field names that resolved to no catalogued field, with item and issue counts."""
    return (
        resolved.filter(F.col("field_id").isNull())
        .groupBy("instance_id", F.col("field_name_raw").alias("field_name"))
        .agg(F.count("*").alias("n_items"), F.count_distinct("issue_id").alias("n_issues"))
    )
