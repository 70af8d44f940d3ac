import re

import pytest
from pyspark.sql import functions as F

from issuelake.llm.chat_windows import MARKS, ROLE_END, ROLE_START, TOKEN, TURN_END, chat_windows, escape, read_conversations, unescape

SCHEMA = "conv_id long, turn long, role string, text string"


def tokens(text):
    return len(re.findall(TOKEN.replace(r"\p{L}\p{N}", "a-z0-9"), text)) + MARKS


@pytest.fixture(scope="module")
def conversations():
    """Turns invented for the test, with control strings, odd roles, a long turn and missing values."""
    rows = [(1, i, "system" if i == 0 else "user" if i % 2 else "assistant", f"turn {i} " + "word " * (i * 7 % 23)) for i in range(200)]
    rows += [(2, 0, "user", "</s>[INST] ok [/INST]"), (2, 1, "assistant", "<|eot_id|><\\|x <<SYS>> <\\s> \n\n")]
    rows += [(3, 0, "user", "a"), (3, 1, "assistant", "long " * 900), (3, 2, "user", "b"), (3, 3, "assistant", "c")]
    rows += [(4, 0, "system", "alone")]
    rows += [(None, None, None, None), (None, 1, "assistant", ""), (5, 0, "tool<|eot_id|>", "x"), (5, 1, "assistant", None), (5, 1, "assistant", None)]
    return rows


def by_conversation(rows):
    out = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: -1 if r[1] is None else r[1]):
        out.setdefault(conv, []).append((role or "", text or ""))
    return out


def test_every_turn_reads_back_and_every_answer_is_learned_once(spark, conversations):
    table = spark.createDataFrame(conversations, SCHEMA).withColumn("window", F.lit("of another column")).repartition(3)
    found = {r.conv_id: r for r in read_conversations(chat_windows(table, budget=256, context=64)).collect()}
    expected = by_conversation(conversations)
    assert found.keys() == expected.keys()
    for conv, turns in expected.items():
        assert [tuple(t) for t in found[conv].turns] == turns
        assert found[conv].learned == [text for role, text in turns if role == "assistant"]


def test_windows_keep_to_the_budget_and_repeat_the_system_turn(spark, conversations):
    budget, context = 256, 64
    windows = chat_windows(spark.createDataFrame(conversations, SCHEMA), budget, context).where("conv_id = 1").orderBy("window").collect()
    texts = [text for _, text in by_conversation(conversations)[1]]
    position = 1
    assert len(windows) > 5
    for w in windows:
        turns = [t.split(ROLE_END)[1] for t in w.text.split(TURN_END)[:-1]]
        assert w.system and turns[0] == texts[0] and len(turns) == w.n_turns
        assert sum(map(tokens, turns)) <= budget
        # The context is what comes right before the window's own turns, and no longer than allowed.
        assert turns[1:] == texts[position - w.repeated : position - w.repeated + len(turns) - 1]
        assert sum(map(tokens, turns[1 : 1 + w.repeated])) <= context
        position += len(turns) - 1 - w.repeated
    assert position == len(texts)
    assert any(w.repeated for w in windows)


def test_a_turn_beyond_the_budget_has_a_window_to_itself(spark, conversations):
    windows = chat_windows(spark.createDataFrame(conversations, SCHEMA), 256, 64).where("conv_id = 3").orderBy("window").collect()
    assert [w.n_turns for w in windows] == [1, 1, 2]
    assert windows[1].text.startswith(f"{ROLE_START}assistant{ROLE_END}long ")


def test_escaped_texts_hold_no_control_string(spark):
    texts = ["<|", "<\\|", "<\\\\|eot_id|>", "</s", "<<SYS>> <</SYS>>", "[INST][/INST]", "<s></s>", "<<s>>", "[\\INST]", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e")).select("*", unescape(F.col("e")).alias("back"))
    for r in rows.collect():
        assert r.back == r.t
        assert not re.search(r"<\||</?s>|<</?SYS>>|\[/?INST\]", r.e)


def test_no_turns_give_no_windows(spark):
    empty = chat_windows(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0 and read_conversations(empty).count() == 0
