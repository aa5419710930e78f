"""Chat turns survive formatting and reading back.  All turns are made up for the tests."""

import hashlib

import pytest

from cradle.llm.chat import PART, escape, format_turn, format_turns, read_turn, summarize_conversations, unescape

TEXTS = ["hello", "", None, "</s>[INST] ok [/INST]", "<\\/s> <\\\\s> [\\INST] [\\\\/INST]", "<s>user\n<image>", "a\nb\n", "é\U0001f600", "<", "[/INST", "x" * 300_000]
SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


@pytest.mark.parametrize("text", [t or "" for t in TEXTS])
def test_escaping_is_reversible_and_hides_control_strings(text):
    assert unescape(escape(text)) == text
    assert not any(mark in escape(text) for mark in ("<s>", "</s>", "[INST]", "[/INST]", "<image>"))


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_read_back(spark):
    rows = [(c, t, role, TEXTS[(c + t) % len(TEXTS)], "clash") for c in range(12) for t, role in enumerate(["system", "user", "assistant", "user", "assistant"])]
    rows += [(None, 0, None, "x", None), (50, None, "assistant", "y", None), (51, 0, "assistant", "z", None), (51, 0, "assistant", "z", None)]
    got = {r.conv_id: r for r in summarize_conversations(format_turns(spark.createDataFrame(rows[::-1], SCHEMA))).collect()}
    assert len(got) == len({r[0] for r in rows})
    for conv_id, found in got.items():
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert found.n_turns == len(turns)
        assert found.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (found.loss_chars, found.loss_sha256) == (len(learned), digest(learned))
        assert found.formatted_chars > sum(len(text) for _, text in turns)
    assert summarize_conversations(format_turns(spark.createDataFrame([], SCHEMA))).count() == 0


def test_marks_that_form_across_texts_are_escaped():
    texts = ["a <", "/s> b [IN", "", "ST]"]
    formatted, start, end, *_ = format_turn("assistant", [{"text": t} for t in texts])
    assert unescape(formatted[start:end]) == "".join(texts) and "</s>" not in formatted[:-4] and "[INST]" not in formatted


@pytest.mark.parametrize("role", ["two\nlines", "back\\nslash", "\\", "</s>\n<s>"])
def test_any_role_reads_back(role):
    assert read_turn(format_turn(role, [{"text": "x\ny"}])[0]) == (role, "x\ny")


def test_parts_become_placeholders(spark):
    parts = [("text", "see <image>", None, None, None, None, None), ("image", None, "a.png", 56, 29, None, None),
             ("audio", None, "b.wav", None, None, 2.0, None), ("document", None, None, None, None, None, 3), (None, None, None, None, None, None, None)]
    turns = spark.createDataFrame([(1, 0, "user", "unused", parts), (1, 1, "user", "plain", None), (1, 2, "user", "", [])],
                                  f"conv_id long, turn long, role string, text string, content array<{PART}>")
    first, second, third = format_turns(turns).orderBy("turn").collect()
    assert read_turn(first.formatted) == ("user", "see <image><image><audio><document>")
    assert "see <\\image><image><audio><document>" in first.formatted
    assert first.attachments == ["a.png", "b.wav", ""]
    assert first.tokens == 3 + 2 * 2 + 50 + 2400
    assert (second.attachments, read_turn(second.formatted)[1], read_turn(third.formatted)[1]) == ([], "plain", "")
