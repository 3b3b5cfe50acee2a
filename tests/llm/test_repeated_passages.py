"""Repeated passages against a plain search over all windows, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from sparkwright.llm.repeated_passages import repeated_passages, round_limits


def _expected(rows, window):
    owner, out = {}, []
    split = [(i, re.findall("[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    for i, words in split:
        for p in range(len(words) - window + 1 if i is not None else 0):
            key = tuple(words[p:p + window])
            owner[key] = min(owner.get(key, i), i)
    for i, words in split:
        drop = set()
        for p in range(len(words) - window + 1 if i is not None else 0):
            if owner[tuple(words[p:p + window])] < i:
                drop.update(range(p, p + window))
        out.append((i, len(words), len(drop), " ".join(w for k, w in enumerate(words) if k not in drop)))
    return sorted(out, key=str)


def _found(spark, rows, window):
    all_rows, changed = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), window=window)
    cut = {(r.id, r.digest): r for r in changed.collect()}
    out = []
    texts = {(i, hashlib.sha256(" ".join(re.findall("[^\x20\x09-\x0D]+", t or "")).encode()).hexdigest()): t for i, t in rows}
    for r in all_rows.collect():
        words = " ".join(re.findall("[^\x20\x09-\x0D]+", texts[(r.id, r.digest)] or ""))
        if r.id is not None and r.first is not None and r.first < r.id and r.words >= window:
            out.append((r.id, r.words, r.words, ""))
        elif (r.id, r.digest) in cut:
            out.append((r.id, r.words, cut[(r.id, r.digest)].removed, cut[(r.id, r.digest)].kept_text))
        else:
            out.append((r.id, r.words, 0, words))
    return sorted(out, key=str)


def _corpus(rng, window, count, vocabulary):
    passages = [[rng.choice(vocabulary) for _ in range(rng.randrange(window, 3 * window))] for _ in range(12)]
    passages += [["ha"] * (2 * window), ["tick", "tock"] * window, ["ü", "b c\x0bd"] * window]
    rows = []
    for i in range(count):
        words = []
        for _ in range(rng.randrange(4)):
            words += [rng.choice(vocabulary) for _ in range(rng.randrange(2 * window))]
            cut = rng.choice(passages)
            words += cut[rng.randrange(window // 2 + 1):]
        rows.append((i, rng.choice([" ", "\n", "  "]).join(words)))
    rng.shuffle(rows)
    return rows + [(count, None), (count + 1, ""), (count + 2, " \n\t"), (count + 3, rows[0][1]), rows[1], (None, rows[2][1])]


@pytest.mark.parametrize("window,words", [(50, 400), (50, 3), (12, 30), (1, 9)])
def test_matches_plain_search(spark, window, words):
    rng = random.Random(window + words)
    rows = _corpus(rng, window, 60, [f"w{k}" for k in range(words)])
    assert _found(spark, rows, window) == _expected(rows, window)


def test_no_rows(spark):
    assert _found(spark, [], 50) == []


def test_rounds_leave_room_to_elect():
    for window in range(1, 400):
        limits, _, choice = round_limits(window)
        assert choice >= max([1, *limits])
