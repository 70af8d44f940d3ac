"""Fixed issue columns from the current issue document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuelake.constants import NAME_BYTES, SHORT_NAME_BYTES, SUMMARY_BYTES, UNDEFINED_CATEGORY
from issuelake.functions import bare_date, normalize_text, to_storage_time, vget, vstr
from issuelake.functions.variant import text_number, vtext

ISSUE_COLUMNS = (
    "instance_id", "issue_id", "project_id", "issue_key", "issue_type_name", "status_name",
    "priority_name", "resolution_name", "assignee_user_key", "assignee_display_name",
    "reporter_user_key", "reporter_display_name", "parent_key", "summary", "created_at",
    "updated_at", "resolved_at", "due_date", "original_estimate_sec", "remaining_estimate_sec",
    "time_spent_sec",
)


def _user_key(doc, role: str) -> F.Column:
    key = F.nullif(vstr(doc, f"$.fields.{role}.key"), F.lit(""))
    return normalize_text(F.coalesce(key, vstr(doc, f"$.fields.{role}.name")), NAME_BYTES)


def _seconds(doc, fid: str) -> F.Column:
    return text_number(vtext(vget(doc, f"$.fields.{fid}"))).try_cast("bigint")


def issue_column_exprs(doc="doc", zone: str = "+09:00") -> list[F.Column]:
    """Expressions of the fixed issue columns (besides instance and issue id) of a document."""
    d = F.col(doc) if isinstance(doc, str) else doc
    return [
        vstr(d, "$.fields.project.id").alias("project_id"),
        vstr(d, "$.key").alias("issue_key"),
        normalize_text(vstr(d, "$.fields.issuetype.name"), SHORT_NAME_BYTES).alias("issue_type_name"),
        normalize_text(vstr(d, "$.fields.status.name"), SHORT_NAME_BYTES).alias("status_name"),
        normalize_text(vstr(d, "$.fields.priority.name"), SHORT_NAME_BYTES).alias("priority_name"),
        normalize_text(vstr(d, "$.fields.resolution.name"), SHORT_NAME_BYTES).alias("resolution_name"),
        _user_key(d, "assignee").alias("assignee_user_key"),
        normalize_text(vstr(d, "$.fields.assignee.displayName"), NAME_BYTES).alias("assignee_display_name"),
        _user_key(d, "reporter").alias("reporter_user_key"),
        normalize_text(vstr(d, "$.fields.reporter.displayName"), NAME_BYTES).alias("reporter_display_name"),
        F.nullif(vstr(d, "$.fields.parent.key"), F.lit("")).alias("parent_key"),
        normalize_text(vstr(d, "$.fields.summary"), SUMMARY_BYTES).alias("summary"),
        to_storage_time(vstr(d, "$.fields.created"), zone).alias("created_at"),
        to_storage_time(vstr(d, "$.fields.updated"), zone).alias("updated_at"),
        to_storage_time(vstr(d, "$.fields.resolutiondate"), zone).alias("resolved_at"),
        bare_date(vstr(d, "$.fields.duedate")).alias("due_date"),
        _seconds(d, "timeoriginalestimate").alias("original_estimate_sec"),
        _seconds(d, "timeestimate").alias("remaining_estimate_sec"),
        _seconds(d, "timespent").alias("time_spent_sec"),
        F.nullif(vstr(d, "$.fields.status.statusCategory.key"), F.lit("")).alias("embedded_category"),
    ]


def project_issue_columns(current: DataFrame, zone: str = "+09:00") -> DataFrame:
    """Fixed issue columns of each issue's current document.

    ``current`` has one document per (instance_id, issue_id).  The result also
    carries ``embedded_category``, the status category the payload itself sends.
    """
    return current.select("instance_id", "issue_id", *issue_column_exprs("doc", zone))


def status_map(statuses: DataFrame) -> DataFrame:
    """One category per (instance_id, exact status name)."""
    return statuses.groupBy("instance_id", "status_name").agg(
        F.max("status_category").alias("mapped_category")
    )


def resolve_status_category(issues: DataFrame, statuses: DataFrame) -> DataFrame:
    """Status category: the payload's own, else the instance's status map, else undefined."""
    m = status_map(statuses)
    return issues.join(F.broadcast(m), ["instance_id", "status_name"], "left").withColumn(
        "status_category",
        F.coalesce(F.col("embedded_category"), F.col("mapped_category"), F.lit(UNDEFINED_CATEGORY)),
    ).drop("mapped_category")


def _digest(c: F.Column) -> F.Column:
    return F.substring(F.sha2(c, 256), 1, 8)


def pseudonymize_issues(issues: DataFrame) -> DataFrame:
    """Replace summaries and people's keys and names with stable short SHA-256 digests.

    Summary becomes ``issue-`` + h(issue key); a user key becomes ``key-`` +
    h(user key) and its display name ``user-`` + h(user key).  NULL stays NULL.
    This is pseudonymization, not anonymization: other attributes are kept.
    """
    out = issues.withColumn(
        "summary",
        F.when(F.col("issue_key").isNotNull(), F.concat(F.lit("issue-"), _digest(F.col("issue_key")))),
    )
    for role in ("assignee", "reporter"):
        key = F.col(f"{role}_user_key")
        out = out.withColumn(
            f"{role}_display_name", F.when(key.isNotNull(), F.concat(F.lit("user-"), _digest(key)))
        ).withColumn(f"{role}_user_key", F.when(key.isNotNull(), F.concat(F.lit("key-"), _digest(key))))
    return out


def _pseudonymous_person(person: F.Column) -> F.Column:
    """A person object with digests for key, name and display name; anything else as it is."""
    key = F.coalesce(F.nullif(vstr(person, "$.key"), F.lit("")), F.nullif(vstr(person, "$.name"), F.lit("")))
    null = F.parse_json(F.lit("null"))

    def replaced(name: F.Column, value: F.Column) -> F.Column:
        kind = F.when(name.isin("key", "name"), "key-").when(name == "displayName", "user-")
        return F.when(kind.isNull(), value).when(key.isNull(), null).otherwise(F.concat(kind, _digest(key)).cast("variant"))

    parts = F.try_variant_get(person, "$", "map<string,variant>")
    return F.when(parts.isNotNull(), F.to_variant_object(F.transform_values(parts, replaced))).otherwise(person)


def pseudonymize_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with summary, people and change authors of the whole document ``doc`` replaced by digests.

    The digests equal those of ``pseudonymize_issues``.  Comments, links and the values of changes stay, so
    the result is not anonymous.
    """
    summary = F.concat(F.lit("issue-"), _digest(F.col("issue_key"))).cast("variant")

    def field(name: F.Column, value: F.Column) -> F.Column:
        return (
            F.when((name == "summary") & F.col("issue_key").isNotNull(), summary)
            .when(name.isin("assignee", "reporter", "creator"), _pseudonymous_person(value))
            .otherwise(value)
        )

    def entry(history: F.Column) -> F.Column:
        parts = F.try_variant_get(history, "$", "map<string,variant>")
        return F.to_variant_object(
            F.transform_values(parts, lambda name, value: F.when(name == "author", _pseudonymous_person(value)).otherwise(value))
        )

    def log(name: F.Column, value: F.Column) -> F.Column:
        histories = F.try_variant_get(value, "$", "array<variant>")
        return F.when((name == "histories") & histories.isNotNull(), F.to_variant_object(F.transform(histories, entry))).otherwise(value)

    def part(name: F.Column, value: F.Column) -> F.Column:
        inner = F.try_variant_get(value, "$", "map<string,variant>")
        return (
            F.when((name == "fields") & inner.isNotNull(), F.to_variant_object(F.transform_values(inner, field)))
            .when((name == "changelog") & inner.isNotNull(), F.to_variant_object(F.transform_values(inner, log)))
            .otherwise(value)
        )

    return docs.withColumn("doc", F.to_variant_object(F.transform_values(F.try_variant_get("doc", "$", "map<string,variant>"), part)))
