"""Typed entity-attribute-value rows of custom and multi-valued fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuelake.constants import NAMED_TYPES, OPTION_TYPES, VAL_ID_BYTES, VAL_STR_BYTES
from issuelake.functions import bare_date_midnight, normalize_text, to_storage_time, vget, vstr
from issuelake.functions.variant import is_object, landed_text, text_number, vhas, vtext

VALUE_COLUMNS = ("instance_id", "issue_id", "field_id", "val_seq", "val_str", "val_num", "val_date", "val_id")


def shred_field_values(current: DataFrame, catalog: DataFrame, zone: str = "+09:00") -> DataFrame:
    """One typed row per value of every catalogued EAV field of each current document.

    Per value, the first match: JSON null gives no row; a number field gives
    ``val_num``; a date field its midnight and a datetime field storage time in
    ``val_date``; a user (type or ``displayName`` key) gives display name and
    key/name; an option (type or ``value`` key) value and id; a named object
    (type or ``name`` key) name and id; other objects their JSON text; anything
    else its text.  Array fields give one row per element at its 0-based
    position; null elements give no row but keep their position.
    """
    eav = catalog.filter(F.col("storage_kind") == "EAV").select(
        "instance_id", "field_id",
        (F.col("schema_type") == "array").alias("is_array"),
        F.when(F.col("schema_type") == "array", F.col("schema_items")).otherwise(F.col("schema_type")).alias("t"),
    )
    entries = current.select(
        "instance_id", "issue_id",
        F.explode(vget("doc", "$.fields", "map<string,variant>")).alias("field_id", "value"),
    )
    j = entries.join(F.broadcast(eav), ["instance_id", "field_id"])
    elems = F.when(
        F.col("is_array"), F.coalesce(F.try_variant_get("value", "$", "array<variant>"), F.array())
    ).otherwise(F.array(F.col("value")))
    exploded = j.select(
        "instance_id", "issue_id", "field_id", "t",
        F.posexplode(elems).alias("val_seq", "e"),
    ).filter(~F.is_variant_null("e"))
    e = F.col("e")
    t = F.col("t")
    txt = vtext(e)
    obj = is_object(e)
    is_user = obj & ((t == "user") | vhas(e, "$.displayName"))
    is_option = obj & (t.isin(*OPTION_TYPES) | vhas(e, "$.value"))
    is_named = obj & (t.isin(*NAMED_TYPES) | vhas(e, "$.name"))
    user_id = F.coalesce(F.nullif(vstr(e, "$.key"), F.lit("")), vstr(e, "$.name"))
    scalar = ~t.isin("number", "date", "datetime")
    raw_str = (
        F.when(~scalar, F.lit(None).cast("string"))
        .when(is_user, vstr(e, "$.displayName"))
        .when(is_option, vstr(e, "$.value"))
        .when(is_named, vstr(e, "$.name"))
        .when(obj, F.to_json(e))
        .otherwise(landed_text(e))
    )
    raw_id = (
        F.when(~scalar, F.lit(None).cast("string"))
        .when(is_user, user_id)
        .when(is_option | is_named, vstr(e, "$.id"))
    )
    return exploded.select(
        "instance_id", "issue_id", "field_id",
        F.col("val_seq").cast("int").alias("val_seq"),
        normalize_text(raw_str, VAL_STR_BYTES).alias("val_str"),
        F.when(t == "number", text_number(txt)).alias("val_num"),
        F.when(t == "date", bare_date_midnight(txt))
        .when(t == "datetime", to_storage_time(txt, zone))
        .alias("val_date"),
        normalize_text(raw_id, VAL_ID_BYTES).alias("val_id"),
    )
