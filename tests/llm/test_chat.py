"""Chat layouts become the same turns, and formatted chats read back exactly.

All chats here are made up for the tests.
"""

import hashlib

import pytest
from firmtrace.llm import chat


def test_layouts_become_canonical_turns(spark):
    expected = [("user", "hi"), ("assistant", "yo")]
    tables = [
        spark.createDataFrame([(1, "hi", "yo", 5)], "conv_id long, prompt string, response string, n_turns int"),
        spark.createDataFrame([(1, "hi", None, "yo")], "conv_id long, instruction string, input string, output string"),
        spark.createDataFrame([(1, [("user", "hi"), ("assistant", "yo")])],
                              "conv_id long, messages array<struct<role:string,content:string>>"),
        spark.createDataFrame([(1, [("human", "hi"), ("gpt", "yo")])],
                              "conv_id long, conversations array<struct<from:string,value:string>>"),
        spark.createDataFrame([(1, 1, "assistant", "yo"), (1, 0, "user", "hi")], "conv_id long, turn int, role string, text string"),
    ]
    for table in tables:
        turns = sorted(chat.canonical_turns(table).collect(), key=lambda r: r.turn)
        assert [(r.role, r.text) for r in turns] == expected
    with pytest.raises(ValueError, match="no chat layout"):
        chat.canonical_turns(tables[0].select("conv_id", "prompt"))


def test_formatted_chats_read_back(spark):
    markers = ["<|end|>", "<|turn:user|>x", "\\", "\\\\<|>", "<\\|", "|\\>", "<", "|", ">", "", None, "é<||>\n", "a" * 50_000]
    rows = [(c, t, ["user", "assistant", "|>", None][(t + c) % 4], markers[(t * 5 + c) % len(markers)])
            for c in range(6) for t in range(30)]
    rows += [(9, 0, "assistant", "twice")] * 2 + [(None, 0, "assistant", "no id")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, head string")
    chats = chat.format_chats(chat.canonical_turns(turns))
    got = {r.conv_id: r for r in chat.chat_digests(chats).collect()}
    for conv in {r[0] for r in rows}:
        own = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=lambda r: r[1])]
        loss = "".join(t for r, t in own if r == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(own), digest("".join(f"{a}\n{b}\n" for a, b in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), digest(loss))
    assert chat.format_chats(turns.limit(0)).count() == 0
