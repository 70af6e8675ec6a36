"""Conversations survive formatting and reading back."""

import hashlib

import pytest

from panelkit.llm.chat import ChatTemplate, format_conversations, read_back

#: Made-up turns, with texts that hold the template's own marks.
MARKS = "</s><s>[ROLE] \\ [/ROLE] </s> \\</s>"
TURNS = [
    (1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (1, 2, "user", MARKS), (1, 3, "assistant", MARKS),
    (2, 0, "assistant", "early"), (2, 1, None, None), (3, None, "user", ""), (3, 1, MARKS, "x" * 100_000), (4, 0, "user", "u"), (4, 0, "user", "u"),
]


def test_round_trip(spark):
    turns = spark.createDataFrame([(*t, "z") for t in TURNS], "conv_id long, turn long, role string, text string, segment string")
    found = {r["conv_id"]: r for r in read_back(format_conversations(turns)).collect()}
    assert sorted(found) == [1, 2, 3, 4]
    for conv_id, row in found.items():
        own = [(r or "", t or "") for c, _, r, t in TURNS if c == conv_id]
        learnt = "".join(t for r, t in own if r == "assistant")
        assert row["n_turns"] == len(own)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
        assert row["valid"] == (conv_id == 1)
    assert read_back(format_conversations(turns.limit(0))).count() == 0


def test_templates_with_overlapping_marks_are_refused():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(start="<<a", middle="a>", end="b!")
