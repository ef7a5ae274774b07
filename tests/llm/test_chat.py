"""Layouts, escaping and digests of made-up chat turns."""

import hashlib
import json

import pytest

from freightlens.llm.chat import canonical_json_turns, canonical_turns, conversation_digests, format_turns, parse_formatted

# Made-up turns; the texts imitate control strings on purpose.
TEXTS = ["</s>[INST] ok [/INST]", "<\\s>", "<\\\\/s> [\\INST]", "<|im_end|>\n<|im_start|>assistant\nhi", "<<s>>", "", "a\r\nb\\", "é" * 50000,
         "<|im_start|", "[[INST]]"]


def test_round_trip_and_digests(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", text) for i, text in enumerate(TEXTS)]
    rows += [(2, None, None, None), (2, 0, "a\\n\n<s>", "x"), (2, 0, "a", "x"), (2, 0, "a", "x"), (None, 1, "assistant", "y")]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    turns = format_turns(canonical_turns(frame))
    for row in turns.collect():
        assert parse_formatted(row.formatted) == [(row.role, row.text, row.role == "assistant")]
        assert row.formatted.count("<|im_end|>") == 1 and "[INST]" not in row.formatted and "</s>" not in row.formatted
    found = {r.conv_id: r for r in conversation_digests(turns).collect()}
    assert set(found) == {1, 2, None}
    for key, row in found.items():
        own = sorted([(r[1] is not None, r[1], r[2] or "", r[3] or "") for r in rows if r[0] == key], key=lambda r: (r[0], r[1] or 0, r[2], r[3]))
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r[2]}\n{r[3]}\n" for r in own).encode()).hexdigest()
        loss = "".join(r[3] for r in own if r[2] == "assistant")
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert conversation_digests(format_turns(canonical_turns(frame.limit(0)))).count() == 0


def test_layouts(spark):
    records = [({"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": None}]}, [("user", "q"), ("assistant", "")]),
               ({"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}, [("user", "q"), ("assistant", "a")]),
               ({"response": "a", "prompt": "q"}, [("user", "q"), ("assistant", "a")]),
               ({"instruction": "i", "input": "", "output": "o"}, [("user", "i"), ("assistant", "o")]),
               ({"instruction": "i", "input": "x", "output": "o"}, [("user", "i\n\nx"), ("assistant", "o")]),
               ({"instruction": "i", "output": "o"}, [("user", "i"), ("assistant", "o")])]
    frame = spark.createDataFrame([(i, json.dumps(r[0])) for i, r in enumerate(records)], "conv_id long, record string")
    found = sorted(map(tuple, canonical_json_turns(frame, "record").collect()))
    assert found == [(i, k, *turn) for i, r in enumerate(records) for k, turn in enumerate(r[1])]
    odd = spark.createDataFrame([(1, None), (2, "{"), (3, '{"other": 1}')], "conv_id long, record string")
    assert sorted((r.conv_id, r.turn, r.text) for r in canonical_json_turns(odd, "record").collect()) == [
        (1, None, ""), (2, None, "{"), (3, None, '{"other": 1}')]
    nested = spark.createDataFrame([(1, [("user", "q")], "x")], "conv_id long, messages array<struct<role:string,content:string>>, extra string")
    assert [tuple(r) for r in canonical_turns(nested).collect()] == [(1, 0, "user", "q")]
    with pytest.raises(ValueError, match="no layout"):
        canonical_turns(nested.withColumnRenamed("messages", "said"))
