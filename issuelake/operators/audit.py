"""Data-quality audits: source data shapes and table integrity rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuelake.constants import CHANGE_TEXT_BYTES, STATUS_CATEGORIES, SUMMARY_BYTES, UNDEFINED_CATEGORY, VAL_ID_BYTES, VAL_STR_BYTES
from issuelake.functions import to_storage_time, vget, vhas, vstr

ISSUE_CHECKS = ("A2", "A4", "A5", "A6", "A10")


def document_shape_flags(docs: DataFrame, zone: str = "+09:00") -> DataFrame:
    """Per parseable document: which source-shape checks it can observe and which it breaks."""
    d = docs.filter(F.col("doc").isNotNull())
    hist = F.coalesce(vget("doc", "$.changelog.histories", "array<variant>"), F.array())
    times = F.transform(hist, lambda h: to_storage_time(vstr(h, "$.created"), zone))
    known = F.filter(times, lambda t: t.isNotNull())
    items = F.flatten(F.transform(hist, lambda h: F.coalesce(vget(h, "$.items", "array<variant>"), F.array())))
    fields = vget("doc", "$.fields", "map<string,variant>")
    reporter = vget("doc", "$.fields.reporter")
    has_reporter = reporter.isNotNull() & ~F.is_variant_null(reporter)
    rep_ok = (vhas("doc", "$.fields.reporter.key") | vhas("doc", "$.fields.reporter.name")) & ~vhas(
        "doc", "$.fields.reporter.accountId"
    )
    return d.select(
        "instance_id", "project_id",
        (~vhas("doc", "$.changelog")).alias("A2_bad"),
        F.lit(True).alias("A2_obs"),
        (F.size(F.array_distinct(known)) >= 2).alias("A4_obs"),
        ((F.size(F.array_distinct(known)) >= 2) & (F.array_sort(known) != known)).alias("A4_bad"),
        (F.size(items) > 0).alias("A5_obs"),
        F.exists(items, lambda it: ~vhas(it, "$.fieldId")).alias("A5_bad"),
        F.lit(True).alias("A6_obs"),
        F.exists(F.coalesce(F.map_keys(fields), F.array()), lambda k: k.startswith("customfield_")).alias("A6_has"),
        has_reporter.alias("A10_obs"),
        (has_reporter & ~rep_ok).alias("A10_bad"),
    )


def _issue_check_rows(flags: DataFrame, keys: list[str]) -> DataFrame:
    agg = flags.groupBy(*keys).agg(
        F.count_if("A2_bad").alias("A2_f"), F.count("*").alias("n"),
        F.count_if("A4_obs").alias("A4_n"), F.count_if("A4_bad").alias("A4_f"),
        F.count_if("A5_obs").alias("A5_n"), F.count_if("A5_bad").alias("A5_f"),
        F.count_if("A6_has").alias("A6_n"),
        F.count_if("A10_obs").alias("A10_n"), F.count_if("A10_bad").alias("A10_f"),
    )

    def row(check, result, failing):
        return F.struct(F.lit(check).alias("check_id"), result.alias("result"), failing.cast("long").alias("failing"))

    def grade(n_obs, n_bad, bad_result):
        return F.when(n_obs == 0, "WARN").when(n_bad > 0, bad_result).otherwise("PASS")

    checks = F.array(
        row("A2", grade(F.col("n"), F.col("A2_f"), "FAIL"), F.col("A2_f")),
        row("A4", grade(F.col("A4_n"), F.col("A4_f"), "FAIL"), F.col("A4_f")),
        row("A5", grade(F.col("A5_n"), F.col("A5_f"), "WARN"), F.col("A5_f")),
        row("A6", F.when(F.col("n") == 0, "WARN").when(F.col("A6_n") > 0, "PASS").otherwise("FAIL"),
            F.when(F.col("A6_n") > 0, F.lit(0)).otherwise(F.col("n"))),
        row("A10", grade(F.col("A10_n"), F.col("A10_f"), "WARN"), F.col("A10_f")),
    )
    return agg.select(*keys, F.inline(checks))


def audit_source_payloads(docs: DataFrame, zone: str = "+09:00") -> DataFrame:
    """The issue-shape checks per (instance, project) over all landed parseable documents."""
    return _issue_check_rows(document_shape_flags(docs, zone).filter(F.col("project_id").isNotNull()), ["instance_id", "project_id"])


def source_doctor(docs: DataFrame, field_defs: DataFrame, statuses: DataFrame, projects: DataFrame, zone: str = "+09:00") -> DataFrame:
    """PASS, WARN or FAIL per instance and check over landed documents and catalogs.

    ``field_defs`` is the latest fetch, ``statuses`` the status list and
    ``projects`` the latest project listing (raw columns).  An issue check
    with nothing to observe is WARN.
    """
    instances = (
        docs.select("instance_id").union(field_defs.select("instance_id")).union(statuses.select("instance_id"))
        .union(projects.select("instance_id")).distinct()
    )
    issue_rows = _issue_check_rows(document_shape_flags(docs, zone), ["instance_id"])
    # Instances without any parseable document still get the issue checks, as WARN.
    observed = issue_rows.select("instance_id").distinct()
    empty = instances.join(observed, "instance_id", "left_anti").select(
        "instance_id",
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("check_id"), F.lit("WARN").alias("result"), F.lit(0).cast("long").alias("failing"))
            for c in ISSUE_CHECKS
        ])),
    )
    fd = field_defs.groupBy("instance_id").agg(
        F.count_if(F.col("schema").isNotNull()).alias("_with"), F.count("*").alias("_n")
    ).select(
        "instance_id", F.lit("A8").alias("check_id"),
        F.when(F.col("_with") > 0, "PASS").otherwise("FAIL").alias("result"),
        F.when(F.col("_with") > 0, F.lit(0)).otherwise(F.col("_n")).cast("long").alias("failing"),
    )
    st = statuses.groupBy("instance_id").agg(
        F.count_if(~F.coalesce(F.col("statusCategory.key").isin(*STATUS_CATEGORIES), F.lit(False))).alias("_bad")
    )
    st = instances.join(st, "instance_id", "left").select(
        "instance_id", F.lit("A9").alias("check_id"),
        F.when(F.col("_bad").isNull() | (F.col("_bad") > 0), "FAIL").otherwise("PASS").alias("result"),
        F.coalesce(F.col("_bad"), F.lit(0)).cast("long").alias("failing"),
    )
    pj = projects.groupBy("instance_id").agg(
        F.count_if(F.col("id").isNull() | (F.col("id") == "") | F.col("key").isNull() | (F.col("key") == "")).alias("_bad")
    )
    pj = instances.join(pj, "instance_id", "left").select(
        "instance_id", F.lit("A11").alias("check_id"),
        F.when(F.col("_bad").isNull() | (F.col("_bad") > 0), "FAIL").otherwise("PASS").alias("result"),
        F.coalesce(F.col("_bad"), F.lit(0)).cast("long").alias("failing"),
    )
    fd = instances.join(fd, "instance_id", "left").select(
        "instance_id", F.lit("A8").alias("check_id"),
        F.coalesce(F.col("result"), F.lit("FAIL")).alias("result"),
        F.coalesce(F.col("failing"), F.lit(0)).cast("long").alias("failing"),
    )
    return issue_rows.unionByName(empty).unionByName(fd).unionByName(st).unionByName(pj)


def doctor_failed(checks: DataFrame) -> bool:
    """True when any check is FAIL (the audit's exit signal)."""
    return checks.filter(F.col("result") == "FAIL").limit(1).count() > 0


def _rule_row(table: str, rule: str, violations: F.Column) -> F.Column:
    return F.struct(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.coalesce(violations, F.lit(0)).cast("long").alias("violations")
    )


def audit_constraints(issues: DataFrame, values: DataFrame, changes: DataFrame, history: DataFrame) -> DataFrame:
    """Rows breaking key, uniqueness, reference, not-null, category, byte-width and interval rules.

    Each table is read once for all its row rules and its key.  Only keys and flags are shuffled, by issue, and then
    meet as counts per issue, which also shows rows without an issue.  A NULL id belongs to no issue.  The
    uniqueness of issue keys needs a second look at the issues.
    """
    k = ["instance_id", "issue_id"]
    keys = {"issues": k, "values": k + ["field_id", "val_seq"], "changes": k + ["history_id", "item_seq"], "history": k + ["field_id", "valid_from"]}
    tables = {"issues": issues, "values": values, "changes": changes, "history": history}

    def wide(limits: dict[str, int]) -> F.Column:
        return F.greatest(F.lit(False), *[F.octet_length(c) > n for c, n in limits.items()])

    value_limits = {"val_str": VAL_STR_BYTES, "val_id": VAL_ID_BYTES}
    rules = {
        "issues": {
            "width": wide({"summary": SUMMARY_BYTES}),
            "category": ~F.coalesce(F.col("status_category").isin(*STATUS_CATEGORIES, UNDEFINED_CATEGORY), F.lit(False)),
        },
        "values": {"width": wide(value_limits)},
        "changes": {"width": wide({"from_str": CHANGE_TEXT_BYTES, "to_str": CHANGE_TEXT_BYTES})},
        "history": {"width": wide(value_limits), "interval": ~F.coalesce(F.col("valid_from") < F.col("valid_to"), F.lit(False))},
    }
    counted = None
    for name, df in tables.items():
        needed = keys[name] + (["project_id", "issue_key", "created_at", "updated_at"] if name == "issues" else [])
        rules[name]["not_null"] = F.greatest(*[F.col(c).isNull() for c in needed])
        flags = df.select(*keys[name], *[broken.alias(f"{name}_{rule}") for rule, broken in rules[name].items()]).repartition(*k)
        by_key = flags.groupBy(*keys[name]).agg(F.count("*").alias(f"{name}_rows"), *[F.count_if(f"{name}_{r}").alias(f"{name}_{r}") for r in rules[name]])
        by_issue = by_key.withColumn(f"{name}_pk", F.col(f"{name}_rows") - 1).groupBy(*k).agg(
            *[F.sum(f"{name}_{x}").alias(f"{name}_{x}") for x in ("rows", "pk", *rules[name])]
        )
        counted = by_issue if counted is None else counted.unionByName(by_issue, allowMissingColumns=True)
    sums = [c for c in counted.columns if c not in k]
    per_issue = counted.groupBy(*k).agg(*[F.sum(c).alias(c) for c in sums])
    orphaned = F.col("issues_rows").isNull() | F.col("instance_id").isNull() | F.col("issue_id").isNull()
    totals = per_issue.agg(
        *[F.sum(c).alias(c) for c in sums],
        *[F.sum(F.when(orphaned, F.col(f"{name}_rows"))).alias(f"{name}_fk") for name in tables if name != "issues"],
    )
    rows = [
        _rule_row(name, rule, F.col(f"{name}_{rule}"))
        for name in tables for rule in ("pk", *rules[name], *(() if name == "issues" else ("fk",)))
    ]
    by_name = issues.filter(F.col("issue_key").isNotNull()).groupBy("instance_id", "issue_key").agg((F.count("*") - 1).alias("more"))
    unique_key = by_name.agg(F.sum("more").alias("more")).select(F.inline(F.array(_rule_row("issues", "unique_key", F.col("more")))))
    return totals.select(F.inline(F.array(*rows))).unionByName(unique_key)
