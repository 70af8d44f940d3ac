"""Field catalog, project and status lookups.

The field catalog decides how a field is stored: fields of the fixed-column
map become real issue columns, every other field (and every multi-valued one)
becomes entity-attribute-value rows.  Catalog tables are small and bounded by
the trackers' configuration, not by issue volume, so they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuelake.constants import (
    CUSTOM_TYPE_BYTES,
    FIXED_FIELDS,
    NAME_BYTES,
    SCHEMA_TYPE_BYTES,
    SYNTHETIC_FIELDS,
)
from issuelake.functions import normalize_text, strip_ws


def scan_field_catalog(field_defs: DataFrame) -> DataFrame:
    """Flatten fetched field definitions into typed catalog rows.

    A NULL or empty name falls back to the id (a blank of spaces is kept);
    a NULL ``custom`` reads as false; a NULL ``schema`` gives NULL schema columns.
    """
    return field_defs.select(
        "instance_id",
        "fetched_at",
        F.col("id").alias("field_id"),
        F.coalesce(F.nullif(F.col("name"), F.lit("")), F.col("id")).alias("field_name"),
        F.coalesce(F.col("custom"), F.lit(False)).alias("is_custom"),
        F.col("schema.type").alias("schema_type"),
        F.col("schema.items").alias("schema_items"),
        F.col("schema.custom").alias("custom_type"),
    )


def latest_fetch(df: DataFrame, ts: str = "fetched_at") -> DataFrame:
    """Rows of each instance's latest ``ts`` value."""
    w = Window.partitionBy("instance_id")
    return df.withColumn("_last", F.max(ts).over(w)).filter(F.col(ts) == F.col("_last")).drop("_last")


def first_fetch(df: DataFrame, ts: str = "fetched_at") -> DataFrame:
    """Rows of each instance's earliest ``ts`` value."""
    w = Window.partitionBy("instance_id")
    return df.withColumn("_first", F.min(ts).over(w)).filter(F.col(ts) == F.col("_first")).drop("_first")


def with_synthetic_fields(catalog: DataFrame) -> DataFrame:
    """Add the two loader-made fields to every (instance, fetch) of a scanned catalog."""
    synth = F.array(*[
        F.struct(F.lit(fid).alias("field_id"), F.lit(name).alias("field_name"),
                 F.lit(typ).alias("schema_type"))
        for fid, (name, typ) in SYNTHETIC_FIELDS.items()
    ])
    added = (
        catalog.select("instance_id", "fetched_at").distinct()
        .select("instance_id", "fetched_at", F.explode(synth).alias("_s"))
        .select(
            "instance_id", "fetched_at", "_s.field_id", "_s.field_name",
            F.lit(False).alias("is_custom"), "_s.schema_type",
            F.lit(None).cast("string").alias("schema_items"),
            F.lit(None).cast("string").alias("custom_type"),
        )
    )
    plain = catalog.filter(~F.col("field_id").isin(*SYNTHETIC_FIELDS))
    return plain.select(*added.columns).unionByName(added)


def fixed_field_map(spark: SparkSession) -> DataFrame:
    """The 17-row fixed-column map as a DataFrame."""
    columns = {
        "field_id": "string", "map_column": "string", "map_label": "string", "map_kind": "string",
        "map_dimension": "boolean", "map_measure": "boolean",
    }
    rows = [
        F.struct(*[F.lit(v).cast(t).alias(name) for v, (name, t) in zip((fid, *spec), columns.items())])
        for fid, spec in FIXED_FIELDS.items()
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def value_kind(schema_type) -> F.Column:
    """Value kind of a schema type: array MULTI, number NUM, date/datetime DATE, else STR."""
    t = F.col(schema_type) if isinstance(schema_type, str) else schema_type
    return (
        F.when(t == "array", "MULTI")
        .when(t == "number", "NUM")
        .when(t.isin("date", "datetime"), "DATE")
        .otherwise("STR")
    )


def classify_fields(catalog: DataFrame) -> DataFrame:
    """Value kind, storage kind, columns and roles of every catalogued field.

    ``catalog`` is scanned catalog rows (synthetic fields already added).  A
    mapped field that is not MULTI is COLUMN with the map's column, label,
    kind and roles; any other field is EAV, a dimension and not a measure.
    """
    fmap = fixed_field_map(catalog.sparkSession)
    kind = value_kind("schema_type")
    j = catalog.join(F.broadcast(fmap), "field_id", "left")
    is_col = F.col("map_column").isNotNull() & (kind != "MULTI")
    return j.select(
        *[c for c in catalog.columns],
        F.when(is_col, F.col("map_kind")).otherwise(kind).alias("value_kind"),
        F.when(is_col, "COLUMN").otherwise("EAV").alias("storage_kind"),
        F.when(is_col, F.col("map_column")).alias("column_name"),
        F.when(is_col, F.col("map_label")).alias("label_column_name"),
        F.when(is_col, F.col("map_dimension")).otherwise(True).alias("is_dimension"),
        F.when(is_col, F.col("map_measure")).otherwise(False).alias("is_measure"),
    )


def current_catalog(field_defs: DataFrame) -> DataFrame:
    """Classified fields of each instance's latest fetch, synthetic fields included."""
    return classify_fields(with_synthetic_fields(latest_fetch(scan_field_catalog(field_defs))))


def _stored_name(c="field_name", fid="field_id") -> F.Column:
    return F.coalesce(normalize_text(F.col(c), NAME_BYTES), F.col(fid))


def catalog_sync(field_defs: DataFrame) -> DataFrame:
    """The merged fields table after applying every fetch in ``fetched_at`` order.

    Each fetch gets the synthetic fields.  Per (instance, field): the name,
    schema and classification of the latest fetch containing it, ``is_custom``
    of the first, and first/last seen times.
    """
    cat = with_synthetic_fields(
        field_defs.select(
            "instance_id", "fetched_at", F.col("id").alias("field_id"),
            F.col("name").alias("field_name"),
            F.coalesce(F.col("custom"), F.lit(False)).alias("is_custom"),
            F.col("schema.type").alias("schema_type"),
            F.col("schema.items").alias("schema_items"),
            F.col("schema.custom").alias("custom_type"),
        )
    )
    classified = classify_fields(cat)
    latest_cols = [
        "field_name", "schema_type", "schema_items", "custom_type", "value_kind", "storage_kind",
        "column_name", "label_column_name", "is_dimension", "is_measure",
    ]
    agg = classified.groupBy("instance_id", "field_id").agg(
        F.max_by(F.struct(*latest_cols), "fetched_at").alias("_l"),
        F.min_by("is_custom", "fetched_at").alias("is_custom"),
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
    )
    return agg.select(
        "instance_id", "field_id",
        _stored_name("_l.field_name").alias("field_name"),
        "is_custom",
        normalize_text(F.col("_l.schema_type"), SCHEMA_TYPE_BYTES).alias("schema_type"),
        normalize_text(F.col("_l.schema_items"), SCHEMA_TYPE_BYTES).alias("schema_items"),
        normalize_text(F.col("_l.custom_type"), CUSTOM_TYPE_BYTES).alias("custom_type"),
        *[F.col(f"_l.{c}").alias(c) for c in latest_cols[4:]],
        "first_seen_at", "last_seen_at",
    )


def fields_table(field_defs_fetch: DataFrame) -> DataFrame:
    """A fields table from one fetch: classified, names stripped, seen times = fetch time."""
    cat = with_synthetic_fields(scan_field_catalog(field_defs_fetch))
    c = classify_fields(cat)
    return c.select(
        "instance_id", "field_id",
        _stored_name().alias("field_name"),
        "is_custom", "schema_type", "schema_items", "custom_type", "value_kind", "storage_kind",
        "column_name", "label_column_name", "is_dimension", "is_measure",
        F.col("fetched_at").alias("first_seen_at"), F.col("fetched_at").alias("last_seen_at"),
    )


def merge_fields(fields: DataFrame, classified: DataFrame, now) -> DataFrame:
    """Merge a newly classified catalog into the stored fields table.

    A field in both takes the new name, schema, kind, storage, columns and
    roles, keeps ``first_seen_at`` and ``is_custom`` and gets ``last_seen_at``
    = now.  A new field gets both times now.  A vanished field is unchanged.
    With ``now`` None, each instance's time is the classified fetch's ``last_seen_at``.
    """
    if now is None:
        now = F.col("n._now")
    elif not isinstance(now, F.Column):
        now = F.lit(now).cast("timestamp_ntz")
    new_cols = [
        "field_name", "schema_type", "schema_items", "custom_type", "value_kind", "storage_kind",
        "column_name", "label_column_name", "is_dimension", "is_measure",
    ]
    s = fields.alias("s")
    n_now = F.col("last_seen_at") if "last_seen_at" in classified.columns else F.lit(None).cast("timestamp_ntz")
    n = classified.select("instance_id", "field_id", "is_custom", *new_cols, n_now.alias("_now")).withColumn(
        "_m", F.lit(True)
    ).alias("n")
    j = s.join(n, ["instance_id", "field_id"], "full_outer")
    in_new = F.col("n._m").isNotNull()
    in_old = F.col("s.first_seen_at").isNotNull()
    out = [F.col("instance_id"), F.col("field_id")]
    for c in new_cols:
        out.append(F.when(in_new, F.col(f"n.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    out.append(F.when(in_old, F.col("s.is_custom")).otherwise(F.col("n.is_custom")).alias("is_custom"))
    out.append(F.when(in_old, F.col("s.first_seen_at")).otherwise(now).alias("first_seen_at"))
    out.append(F.when(in_new, now).otherwise(F.col("s.last_seen_at")).alias("last_seen_at"))
    return j.select(*out)


def project_rows(project_list_listing: DataFrame) -> DataFrame:
    """Project lookup rows of a listing: id, key, white-space-stripped name, enabled flag."""
    return project_list_listing.select(
        "instance_id",
        F.col("id").alias("project_id"),
        F.col("key").alias("project_key"),
        strip_ws("name").alias("name"),
        "is_enabled",
        "listed_at",
    )


def scan_project_lookup(project_list: DataFrame) -> DataFrame:
    """Latest project list of each instance, with the admin's enabled flag."""
    return project_rows(latest_fetch(project_list, "listed_at")).drop("listed_at").dropDuplicates(
        ["instance_id", "project_id"]
    )


def scan_status_lookup(status_list: DataFrame) -> DataFrame:
    """Each instance's map from exact status name to status category key."""
    return status_list.select(
        "instance_id",
        F.col("name").alias("status_name"),
        F.col("statusCategory.key").alias("status_category"),
    )


def merge_projects(projects: DataFrame, discovered: DataFrame, now) -> DataFrame:
    """Merge a discovered project list into the stored projects, never touching ``is_enabled``.

    A project in both takes the discovered key and name and gets ``updated_at``
    = now.  A new project starts disabled with both times now.  A vanished
    project is unchanged.  With ``now`` None, each instance's time is the listing's ``listed_at``.
    """
    if now is None:
        now = F.col("d._now")
    elif not isinstance(now, F.Column):
        now = F.lit(now).cast("timestamp_ntz")
    s = projects.alias("s")
    d_now = F.col("listed_at") if "listed_at" in discovered.columns else F.lit(None).cast("timestamp_ntz")
    d = discovered.select("instance_id", "project_id", "project_key", "name", d_now.alias("_now")).withColumn(
        "_m", F.lit(True)
    ).alias("d")
    j = s.join(d, ["instance_id", "project_id"], "full_outer")
    in_new = F.col("d._m").isNotNull()
    in_old = F.col("s.created_at").isNotNull()
    return j.select(
        "instance_id", "project_id",
        F.when(in_new, F.col("d.project_key")).otherwise(F.col("s.project_key")).alias("project_key"),
        F.when(in_new, F.col("d.name")).otherwise(F.col("s.name")).alias("name"),
        F.when(in_old, F.col("s.is_enabled")).otherwise(F.lit(False)).alias("is_enabled"),
        F.when(in_old, F.col("s.created_at")).otherwise(now).alias("created_at"),
        F.when(in_new, now).otherwise(F.col("s.updated_at")).alias("updated_at"),
    )


def detect_catalog_drift(
    old_fields: DataFrame, new_fields: DataFrame, old_projects: DataFrame, new_projects: DataFrame
) -> DataFrame:
    """Full-resync requests after catalog changes.

    A field in both catalogs whose value kind differs flags every project
    enabled in the new listing of that instance (reason ``value_kind``); a
    project in both listings whose key differs flags itself (``project_key``).
    """
    o = old_fields.select("instance_id", "field_id", F.col("value_kind").alias("old_kind"))
    n = new_fields.select("instance_id", "field_id", F.col("value_kind").alias("new_kind"))
    drifted = (
        o.join(n, ["instance_id", "field_id"])
        .filter(~F.col("old_kind").eqNullSafe(F.col("new_kind")))
        .select("instance_id")
        .distinct()
    )
    enabled = new_projects.filter("is_enabled").select("instance_id", "project_id")
    by_kind = enabled.join(drifted, "instance_id", "left_semi").withColumn("reason", F.lit("value_kind"))
    op = old_projects.select("instance_id", "project_id", F.col("project_key").alias("old_key"))
    np_ = new_projects.select("instance_id", "project_id", F.col("project_key").alias("new_key"))
    by_key = (
        op.join(np_, ["instance_id", "project_id"])
        .filter(~F.col("old_key").eqNullSafe(F.col("new_key")))
        .select("instance_id", "project_id", F.lit("project_key").alias("reason"))
    )
    return by_kind.unionByName(by_key).distinct()


def suggest_field_unification(fields: DataFrame, unified_members: DataFrame) -> DataFrame:
    """Pairs of non-unified custom fields of different instances with equal name and kind.

    An equi-join on (name, kind) with the residual ``b.instance_id > a.instance_id``;
    two fields of one name in an instance give a pair each.
    """
    cand = (
        fields.filter(F.col("is_custom"))
        .join(unified_members.select("instance_id", "field_id"), ["instance_id", "field_id"], "left_anti")
        .select("instance_id", "field_id", "field_name", "value_kind")
    )
    a = cand.alias("a")
    b = cand.alias("b")
    return a.join(
        b,
        (F.col("a.field_name") == F.col("b.field_name"))
        & (F.col("a.value_kind") == F.col("b.value_kind"))
        & (F.col("b.instance_id") > F.col("a.instance_id")),
    ).select(
        F.col("a.instance_id").alias("a_instance_id"),
        F.col("a.field_id").alias("a_field_id"),
        F.col("b.instance_id").alias("b_instance_id"),
        F.col("b.field_id").alias("b_field_id"),
        F.col("a.field_name").alias("field_name"),
        F.col("a.value_kind").alias("value_kind"),
    )
