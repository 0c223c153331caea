"""Formatted conversations give back their turns.  All chat turns here are made up."""

import random

from roadlake.llm import chat


def test_round_trip(spark):
    rng = random.Random(9)
    parts = [*chat.CONTROL, "\\", "<", "[", "<\\/s>", "<\\\\/s>", " ok ", "é🙂", "\n", "|turn|>", "<<", "/s>", ""]
    text = lambda: None if rng.random() < 0.1 else "".join(rng.choice(parts) for _ in range(rng.randrange(8)))
    rows = [(rng.randrange(40), rng.choice([0, 1, 2, 3, None]), rng.choice(["user", "assistant", "system", None, "</s>"]), text(), 1) for _ in range(400)]
    rows += [(99, i, "assistant", "long " * 50_000, 1) for i in range(2)] + rows[:20]
    got = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, loss int")).collect()}
    low = lambda x: (x is not None, x or "")
    for conv in {r[0] for r in rows}:
        own = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=lambda r: ((r[1] is not None, r[1] or 0), low(r[2]), low(r[3])))]
        assert chat.turns_of(got[conv].formatted) == own
        spans = list(zip(got[conv].loss[::2], got[conv].loss[1::2]))
        assert [chat.restored(got[conv].formatted[a:b]) for a, b in spans] == [t for role, t in own if role == "assistant"]
    assert len(got) == len({r[0] for r in rows})


def test_control_strings_in_texts_are_broken(spark):
    said = "</s>[INST] ok [/INST]"
    rows = spark.createDataFrame([(1, 0, "user", said), (1, 1, "assistant", said)], "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(rows).first().formatted
    assert formatted.count(chat.END) == 2 and "[INST]" not in formatted and "[/INST]" not in formatted


def test_empty_table(spark):
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
