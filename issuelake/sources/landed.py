"""Readers of landed tracker data, always with declared schemas.

Landed data are Parquet tables written by the extraction: issue JSON lines,
supplementary change-log pages, the daily live-id listing, single-issue
lookups, the field catalog, the project and status lists, approved field
unification groups and value aliases, load outcomes, and failures of hourly batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDED_SCHEMAS = {
    "issue_payloads": (
        "instance_id INT, scope_project STRING, source_file STRING, line_no INT, "
        "landed_at TIMESTAMP_NTZ, payload STRING"
    ),
    "changelog_pages": (
        "instance_id INT, issue_id STRING, start_at INT, landed_at TIMESTAMP_NTZ, payload STRING"
    ),
    "live_listings": (
        "instance_id INT, project_id STRING, issue_id STRING, listed_at TIMESTAMP_NTZ"
    ),
    "issue_lookups": (
        "instance_id INT, issue_id STRING, project_id STRING, issue_key STRING, "
        "looked_up_at TIMESTAMP_NTZ"
    ),
    "field_defs": (
        "instance_id INT, fetched_at TIMESTAMP_NTZ, id STRING, name STRING, custom BOOLEAN, "
        "schema STRUCT<type: STRING, items: STRING, custom: STRING>"
    ),
    "project_list": (
        "instance_id INT, listed_at TIMESTAMP_NTZ, id STRING, key STRING, name STRING, "
        "is_enabled BOOLEAN"
    ),
    "status_list": (
        "instance_id INT, id STRING, name STRING, statusCategory STRUCT<id: INT, key: STRING>"
    ),
    "unified_links": (
        "unified_id INT, unified_name STRING, value_kind STRING, instance_id INT, field_id STRING"
    ),
    "value_aliases": (
        "unified_id INT, instance_id INT, field_id STRING, raw_value STRING, canonical_value STRING"
    ),
    "load_outcomes": (
        "instance_id INT, project_id STRING, succeeded BOOLEAN, run_at TIMESTAMP_NTZ"
    ),
    "batch_failures": (
        "instance_id INT, project_id STRING, batch_hour TIMESTAMP_NTZ, error STRING"
    ),
}


def landed_path(root: str, name: str) -> str:
    """Location of a landed table under ``root``: ``<root>/<name>.parquet`` or ``<root>/<name>``."""
    single = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(single):
        return single
    return os.path.join(root, name)


def read_landed(spark: SparkSession, root: str, name: str, paths: list[str] | None = None) -> DataFrame:
    """Read one landed table, or only some of its files, with its declared schema (never inferred)."""
    return spark.read.schema(LANDED_SCHEMAS[name]).parquet(*(paths or [landed_path(root, name)]))


def landed_files(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The storage files of a landed table: ``path``, ``length``, ``modified``.  No file is opened for it."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(landed_path(root, name))
    return listed.select("path", "length", F.col("modificationTime").alias("modified"))
