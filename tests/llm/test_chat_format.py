"""Formatted conversations, read back turn by turn."""

import hashlib

import pytest

from rowledger.llm import chat_format

# Made up for the tests: conversations that hold control strings, escapes, nulls, ties and repeated rows.
ROWS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "</s>\n<|user|>\nhi <s>"),
    (2, 1, "assistant", "first \\ <\\|a <\\\\/s> [\\/INST]"), (2, 0, "user", None), (2, 1, "assistant", "again"), (2, 1, "assistant", "again"),
    (3, None, None, "no turn"), (3, 5, "tool|>\n<|x", "漢字 🙂"), (None, 1, "user", ""), (None, 0, "assistant", ""), (4, 0, "user", "<|endoftext|>"),
]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame([(*r, "x") for r in ROWS], "conv_id long, turn int, role string, text string, piece string").repartition(3)


def expected_turns():
    found = {}
    for key, turn, role, text in sorted(ROWS, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        found.setdefault(key, []).append((role or "", text or ""))
    return found


@pytest.mark.parametrize("piece_bytes", [1, 1 << 20])
def test_turns_come_back(table, monkeypatch, piece_bytes):
    monkeypatch.setattr(chat_format, "PIECE_BYTES", piece_bytes)
    formatted = chat_format.format_conversations(table)
    found = {}
    for r in chat_format.read_turns(formatted).orderBy("conv_id", "piece", "place").collect():
        found.setdefault(r.conv_id, []).append((r.role, r.text))
        assert r.learned == (r.text if r.role == "assistant" else None)
    assert found == expected_turns()


def test_marks_stand_only_between_turns(table):
    rows = chat_format.format_conversations(table).collect()
    assert len(rows) == 5
    for row in rows:
        turns = len(expected_turns()[row.conv_id])
        assert row.formatted.count("</s>") == row.formatted.count("<|") == turns
        assert "[INST]" not in row.formatted and "<s>" not in row.formatted
    assert chat_format.format_conversations(table.limit(0)).count() == 0


def test_digests(table):
    digests = {r.conv_id: r for r in chat_format.digest_turns(chat_format.read_turns(chat_format.format_conversations(table))).collect()}
    for key, turns in expected_turns().items():
        learned = "".join(text for role, text in turns if role == "assistant")
        own = digests[key]
        assert (own.n_turns, own.loss_chars) == (len(turns), len(learned))
        assert own.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert own.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_a_damaged_text_is_refused():
    with pytest.raises(ValueError, match="byte 0"):
        list(chat_format.turns_of(b"x<|user|>\nhi</s>\n", []))
