"""Conversations as training windows of a bounded number of tokens.

Running sums of turn sizes, the system turn left out, cut a conversation into stretches of equal length;
a turn belongs to the stretch in which it ends, so turns stay whole.  Each window starts with the system
turn, repeats the last few turns before its stretch as context, and goes on with its own turns.  Only
assistant texts among the latter are learned from, so each is learned once.

Sums are taken within runs of turn numbers first and over the totals of those runs then, and windows are
put together one by one: no step needs all turns of a conversation in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Marks around the role and after the text of a turn.
ROLE_START, ROLE_END, TURN_END = "<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>"
#: How control strings of common chat templates go on after their first character: <|, <s>, </s>, <<SYS>>, <</SYS>>, [INST], [/INST].
_CONTROL = r"(\||/?s>|</?SYS>>|/?INST\])"
#: Parts of a text of about a token each: up to six letters or digits, or another visible character.
TOKEN = r"[\p{L}\p{N}]{1,6}|[^\p{L}\p{N}\s]"
#: Tokens that the marks and the role of a turn take.
MARKS = 4
#: Turn numbers that are added up together.
RUN = 64


def escape(text: Column) -> Column:
    """``text`` with a backslash after the first character of each control string, so that none is left."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` got."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


def chat_windows(turns: DataFrame, budget: int = 1024, context: int = 256) -> DataFrame:
    """Formatted windows of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A window has at most ``budget`` tokens, of which up to ``context`` repeat turns of earlier windows; more
    only where one turn is longer or the system turn leaves under a quarter.  The system turn is the first
    row of a conversation if its role is ``system``.

    Returns ``conv_id``, ``window`` (ascending, with gaps), ``system`` (whether the text starts with a system
    turn), ``repeated`` (turns after it that are context), ``n_turns`` (all in the text), ``text``, and
    ``loss``: start and length, in code points, of each text to learn from.

    Rows of equal ``turn`` follow each other by a hash, repeated ones as often as they occur.  A null ``turn``
    comes first; null roles and texts count as empty, and null ``conv_id`` as one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        F.struct("conv_id").alias("conv"), F.struct(F.floor(F.col("turn") / RUN).alias("run")).alias("run"), "turn",
        F.xxhash64(role, text).alias("tie"), role.alias("role"), escape(text).alias("body"),
        (F.regexp_count(text, F.lit(TOKEN)) + MARKS).cast("long").alias("tokens"),
    ).withColumn("head", F.concat(F.lit(ROLE_START), escape(F.col("role")), F.lit(ROLE_END)))
    rows = rows.withColumn("chars", (F.char_length("head") + F.char_length("body") + len(TURN_END)).cast("long"))

    in_conv = Window.partitionBy("conv").orderBy("run")
    before = in_conv.rowsBetween(Window.unboundedPreceding, -1)
    whole = in_conv.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.first("first").over(whole)
    runs = (
        rows.groupBy("conv", "run")
        .agg(
            F.count("*").alias("rows"), F.sum("tokens").alias("tokens"), F.sum("chars").alias("chars"),
            F.min(F.struct("turn", "tie", (F.col("role") == "system").alias("system"), "tokens", "chars")).alias("first"),
        )
        .select(
            F.col("conv").alias("of_conv"), F.col("run").alias("of_run"),
            *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("rows", "tokens", "chars")],
            F.sum("tokens").over(whole).alias("all_tokens"),
            first["system"].alias("system"), F.when(first["system"], first["tokens"]).otherwise(0).alias("system_tokens"),
            F.when(first["system"], first["chars"]).otherwise(0).alias("system_chars"),
        )
    )
    upto = Window.partitionBy("conv", "run").orderBy("turn", "tie").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        rows.select("*", F.count("*").over(upto).alias("nth"), F.sum("tokens").over(upto).alias("end"), F.sum("chars").over(upto).alias("chars_end"))
        .join(runs, (F.col("conv") == F.col("of_conv")) & (F.col("run") == F.col("of_run")))
        .withColumn("nth", F.col("nth") + F.col("rows_before"))
        .withColumn("end", F.col("end") + F.col("tokens_before") - F.col("system_tokens"))
        .withColumn("start", F.col("end") - F.col("tokens"))
        .withColumn("char", F.col("chars_end") + F.col("chars_before") - F.col("chars"))
        .withColumn("is_system", F.col("system") & (F.col("nth") == 1))
        .withColumn("stretch", F.greatest(F.lit(budget - context) - F.col("system_tokens"), F.lit(max(budget // 4, context))))
        .withColumn("home", F.floor((F.col("end") - 1) / F.col("stretch")))
    )
    # Stretch w has window 2w + 1.  A turn that starts before the room for context has window 2w to itself.
    edge, next_edge = F.col("home") * F.col("stretch"), (F.col("home") + 1) * F.col("stretch")
    own = F.struct(F.when(F.col("start") < edge - context, 2 * F.col("home")).otherwise(2 * F.col("home") + 1).alias("window"), F.lit(True).alias("own"))
    again = F.struct((2 * F.col("home") + 3).alias("window"), F.lit(False).alias("own"))
    last = 2 * F.floor(F.greatest(F.col("all_tokens") - F.col("system_tokens") - 1, F.lit(0)) / F.col("stretch")) + 1
    alone = F.col("all_tokens") == F.col("system_tokens")
    places = (
        F.when(F.col("is_system"), F.transform(F.sequence(F.lit(1).cast("long"), last), lambda w: F.struct(w.alias("window"), alone.alias("own"))))
        .when(F.col("start") >= next_edge - context, F.array(own, again))
        .otherwise(F.array(own))
    )
    learned = F.col("in.own") & (F.col("role") == "assistant")
    turn = F.struct(
        "nth", "is_system", "in.own", learned.alias("learned"), "char", F.char_length("head").alias("skip"),
        F.char_length("body").alias("length"), F.concat("head", "body", F.lit(TURN_END)).alias("text"),
    )
    grouped = (
        placed.withColumn("in", F.explode(places))
        .groupBy("conv", "in.window")
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"), F.max("system_chars").alias("system_chars"))
        .where(F.exists("turns", lambda t: t["own"]))
    )
    # The first turn after the system turn is where the running number of characters starts in this window.
    after_system = F.filter("turns", lambda t: ~t["is_system"])
    spans = F.transform(
        F.filter("turns", lambda t: t["learned"]),
        lambda t: F.struct(
            (t["char"] - F.col("origin") + F.col("system_chars") + t["skip"]).cast("int").alias("start"), t["length"].alias("length")
        ),
    )
    return grouped.withColumn("origin", F.get(after_system["char"], F.lit(0))).select(
        "conv.conv_id", "window", F.get("turns", F.lit(0))["is_system"].alias("system"),
        F.size(F.filter("turns", lambda t: ~t["own"] & ~t["is_system"])).alias("repeated"), F.size("turns").alias("n_turns"),
        F.array_join(F.col("turns.text"), "").alias("text"), spans.alias("loss"),
    )


def read_conversations(windows: DataFrame) -> DataFrame:
    """Conversations read back from the texts of ``chat_windows``, one row each, so each must fit in memory.

    Returns ``conv_id``, ``turns`` (role and text), ``learned`` (each text under the loss mask, in order) and
    ``formatted_chars`` (the characters of all windows).
    """
    parts = F.slice(F.split("text", r"<\|eot_id\|>"), F.lit(1), F.col("n_turns"))

    def parsed(turn: Column) -> Column:
        pair = F.split(F.substring(turn, F.lit(len(ROLE_START) + 1), F.char_length(turn)), r"<\|end_header_id\|>\n\n")
        return F.struct(unescape(F.get(pair, F.lit(0))).alias("role"), unescape(F.get(pair, F.lit(1))).alias("text"))

    read = windows.select(
        F.struct("conv_id").alias("conv"), "window", F.char_length("text").cast("long").alias("chars"),
        F.transform(F.slice(parts, F.lit(1), F.col("system").cast("int")), parsed).alias("system"),
        F.transform(F.slice(parts, F.col("system").cast("int") + F.col("repeated") + 1, F.col("n_turns")), parsed).alias("turns"),
        F.transform("loss", lambda s: unescape(F.substring("text", s["start"] + 1, s["length"]))).alias("learned"),
    )
    whole = read.groupBy("conv").agg(
        F.array_sort(F.collect_list(F.struct("window", "turns", "learned"))).alias("windows"),
        F.first("system").alias("system"), F.sum("chars").alias("formatted_chars"),
    )
    return whole.select(
        "conv.conv_id", F.concat("system", F.flatten("windows.turns")).alias("turns"), F.flatten("windows.learned").alias("learned"), "formatted_chars"
    )
