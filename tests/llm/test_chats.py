import hashlib
import random

import pytest

from seatwise.llm import chats
from seatwise.llm.chats import escape, format_chats, read_turns, summarise_chats, unescape

LOG = "conv_id long, turn long, message long, seq long, event string, role string, text string, formatted string"
# Made-up pieces of texts that look like the template's own marks.
PIECES = ["#", "##", "### ", " ", "<", "/", "</turn>", "\n", "turn>", "\\", ":", ": ", "user", "é", "中"]


def test_escaped_texts_hold_no_marks():
    rng = random.Random(1)
    for i in range(3000):
        role, text = ("".join(rng.choices(PIECES, k=rng.randrange(9))) for _ in range(2))
        assert unescape(escape(text)) == text and "### " not in escape(text) and "</turn>" not in escape(text)
        turn = f"{chats.OPEN}{escape(role, chats._ROLE_MARKS)}{chats.COLON}{escape(text)}{chats.CLOSE}"
        assert list(read_turns(turn * 2)) == [(role, text)] * 2


@pytest.mark.parametrize("broken", ["text", "### user: text", "user: text</turn>\n", "### user</turn>\n"])
def test_broken_texts_are_refused(broken):
    with pytest.raises(ValueError):
        list(read_turns(broken))


def _summary(turns):
    loss = "".join(t for role, t in turns if role == "assistant")
    return (len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(), len(loss),
            hashlib.sha256(loss.encode()).hexdigest())


@pytest.mark.parametrize("part", [1, 200, 1 << 20])
def test_events_become_the_final_messages(spark, monkeypatch, part):
    monkeypatch.setattr(chats, "PART_CHARS", part)
    rng, events, want = random.Random(part), [], {}
    for conv_id in range(-3, 40):
        seq = 0
        for turn in range(400 if conv_id == 7 else rng.randrange(1, 6)):
            role, text = ("user", "assistant")[turn % 2], ""
            for event in ["start", *rng.choices(["delta", "edit", "regenerate", None], k=rng.randrange(5))]:
                piece = rng.choice([None, "", *PIECES])
                text = (text if event in ("delta", None) else "") + (piece or "")
                events.append((conv_id, turn, 0, seq, event, role, piece, "clash"))
                seq += 1
            want.setdefault(conv_id, []).append((role, text))
    rng.shuffle(events)
    written = format_chats(spark.createDataFrame(events, LOG).repartition(5))
    found = {r.conv_id: tuple(r)[1:5] for r in summarise_chats(written).collect()}
    assert found == {c: _summary(turns) for c, turns in want.items()}
    assert sum(len(r.formatted) for r in written.collect()) == sum(r.formatted_chars for r in summarise_chats(written).collect())


def test_incomplete_events(spark):
    # Made-up events with missing values: text before its start, a turn without number or role, an unknown conversation.
    events = [(1, 0, 0, 0, "delta", "user", "a", None), (1, None, 0, 0, "start", None, None, None), (1, 0, 1, 0, "start", "assistant", "b", None),
              (None, 0, 0, 0, "start", "user", "c", None)]
    table = spark.createDataFrame(events, LOG)
    found = {r.conv_id: tuple(r)[1:5] for r in summarise_chats(format_chats(table)).collect()}
    assert found == {1: _summary([("", ""), ("user", "a"), ("assistant", "b")]), None: _summary([("user", "c")])}
    assert format_chats(table.limit(0)).count() == summarise_chats(format_chats(table.limit(0))).count() == 0
