"""Chat formatting: the log against a fold in plain Python, the template by exact round trips. All texts are made up."""

from __future__ import annotations

import hashlib
import random

from sparkwright.llm.chat import conversation_digests, fold_log, format_conversations, read_turns, render_turns

LOG = "conversation bigint, seq bigint, message string, kind string, role string, text string"


def _folded(events):
    """One conversation's final turns, event by event."""
    messages = {}  # message -> [place, role, text]
    for seq, message, kind, role, text in sorted(events, key=lambda e: e[0]):
        m = messages.setdefault(message, [seq, None, ""])
        m[1] = role if role is not None else m[1]
        m[2] = (m[2] if kind == "delta" else "") + (text or "")
        if kind == "regenerate":
            for later in [k for k, v in messages.items() if v[0] > m[0]]:
                del messages[later]
    return [tuple(m) for m in sorted(messages.values(), key=lambda m: m[0])]


def test_log_equals_a_fold_event_by_event(spark):
    rng = random.Random(4)
    rows, expected = [], {}
    for conversation in [None, *range(40)]:
        events, live = [], []
        for seq in range(rng.randrange(1, 40)):
            kind = rng.choice(["delta", "delta", "edit", "regenerate"]) if live else "delta"
            if not live or (kind == "delta" and rng.random() < 0.4):
                live.append(f"m{seq}")
                message = live[-1]
            else:
                message = rng.choice(live)
            if kind == "regenerate":
                live = live[:live.index(message) + 1]
            events.append((seq, message, kind, rng.choice(["user", "assistant", None]), rng.choice(["a", "b\n", "", None, "<turn>"])))
        expected[conversation] = _folded(events)
        rows += [(conversation, *e) for e in events]
    rng.shuffle(rows)
    found = {}
    for r in fold_log(spark.createDataFrame(rows, LOG)).collect():
        found.setdefault(r.conversation, []).append((r.place, r.role, r.text))
    assert {k: sorted(v, key=lambda m: m[0]) for k, v in found.items()} == expected


def test_template_gives_every_text_back(spark):
    rng = random.Random(9)
    parts = ["\\", "<turn>", "</turn>", "\n", "n", " ", "é", "### Assistant:", "</turn>\n<turn>user\n"]
    text = lambda: rng.choice([None, "", "".join(rng.choices(parts, k=rng.randrange(9)))])
    turns = [(1, i, rng.choice(["assistant", "user", text()]), text()) for i in range(600)] + [(1, 600, "assistant", "long \\</turn> " * 50_000)]
    rendered = render_turns(spark.createDataFrame(turns, "conversation int, place int, role string, text string")).orderBy("place").collect()
    assert read_turns("".join(r.formatted for r in rendered)) == [(role or "", t or "") for _, _, role, t in turns]
    for r in rendered:
        learned = r.formatted[r.loss_from:r.loss_from + r.loss_chars]
        assert read_turns(f"<turn>x\n{learned}\n</turn>\n") == [("x", (r.text or "") if r.role == "assistant" else "")]


def test_digests_read_from_the_formatted_turns(spark):
    hostile = "\\### Assistant: </turn> ok"
    log = [(7, 0, "a", "delta", "user", hostile), (7, 1, "b", "delta", "assistant", hostile[:9]), (7, 2, "b", "delta", None, hostile[9:]),
           (7, 3, "c", "delta", "assistant", "é"), (8, 0, "a", "delta", None, None)]
    formatted = format_conversations(spark.createDataFrame(log, LOG))
    found = {r.conversation: r for r in conversation_digests(formatted).collect()}
    turns = f"user\n{hostile}\nassistant\n{hostile}\nassistant\né\n"
    assert found[7].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest() and found[7].turns == 3
    assert found[7].loss_sha256 == hashlib.sha256((hostile + "é").encode()).hexdigest() and found[7].loss_chars == len(hostile) + 1
    assert found[8].turns_sha256 == hashlib.sha256(b"\n\n").hexdigest() and found[8].loss_chars == 0
    assert conversation_digests(formatted.limit(0)).collect() == []
    assert format_conversations(spark.createDataFrame([], LOG)).collect() == []
