"""Issue documents from landed JSON lines.

A landed line holds one issue object or a search page ``{startAt, maxResults,
total, issues[...]}``.  Each issue of a page becomes its own document with a
0-based ``doc_pos``; a single issue has ``doc_pos`` 0.  Text that is not JSON,
or that has an object with a repeated key, is kept as one document with a NULL
``doc`` and its raw text, so that it can be quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuelake.functions import to_storage_time, vget, vstr

DOC_ORDER = ("updated_at", "landed_at", "source_file", "line_no", "doc_pos")


def explode_documents(payloads: DataFrame, zone: str = "+09:00") -> DataFrame:
    """One row per issue document of each landed payload row.

    Columns: the landed columns, ``doc_pos``, ``doc`` (VARIANT, NULL when
    unparseable), ``issue_id``, ``issue_key``, ``project_id``, ``updated_at``
    (storage wall clock), ``raw_text`` (payload text of unparseable rows) and ``payload``.
    """
    landed = ["instance_id", "scope_project", "source_file", "line_no", "landed_at", "payload"]
    # Columns of their own, so that each line is parsed and each page is taken apart once.
    parsed = payloads.select(*landed, F.try_parse_json("payload").alias("_root"))
    parsed = parsed.withColumn("_issues", vget("_root", "$.issues", "array<variant>"))
    docs = (
        F.when(F.col("_root").isNull(), F.array(F.lit(None).cast("variant")))
        .when(F.col("_issues").isNotNull(), F.col("_issues"))
        .otherwise(F.array("_root"))
    )
    out = parsed.select(*landed, F.posexplode(docs).alias("doc_pos", "doc")).withColumn("doc_pos", F.col("doc_pos").cast("int"))
    return out.select(
        "instance_id", "scope_project", "source_file", "line_no", "landed_at", "doc_pos", "doc",
        vstr("doc", "$.id").alias("issue_id"),
        vstr("doc", "$.key").alias("issue_key"),
        vstr("doc", "$.fields.project.id").alias("project_id"),
        to_storage_time(vstr("doc", "$.fields.updated"), zone).alias("updated_at"),
        F.when(F.col("doc").isNull(), F.col("payload")).alias("raw_text"),
        "payload",
    )


def scan_issue_payloads(payloads: DataFrame, zone: str = "+09:00") -> DataFrame:
    """Landed lines as one row per issue document, with key, project and update time."""
    return explode_documents(payloads, zone).select(
        "instance_id", "source_file", "line_no", "doc_pos", "issue_id", "issue_key",
        "project_id", "updated_at", "landed_at", "raw_text",
    )


def latest_per_issue(docs: DataFrame, order=DOC_ORDER) -> DataFrame:
    """Keep one document per (instance_id, issue_id): the greatest by ``order``.

    Written as a ``max_by`` aggregate so that Spark combines map-side before
    the shuffle on the issue key; identical repeated rows collapse.
    """
    cols = [c for c in docs.columns if c not in ("instance_id", "issue_id")]
    picked = docs.groupBy("instance_id", "issue_id").agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("_v")
    )
    return picked.select("instance_id", "issue_id", "_v.*")
