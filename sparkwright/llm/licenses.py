"""Licence wording inside documents: winnowed fingerprints pick places, banded alignment measures them.

Each template is cut into runs of ``RUN`` words, and of every ``KEEP`` neighbouring runs the one with
the smallest hash goes into an inverted index. The index grows with the templates, not with the
documents, and travels with the tasks. A document run found in the index proposes a template and a
place; the template is then aligned there, allowing for up to ``BAND`` words more or fewer. Variants of a
licence share most words, so a match is named only if the words that tell them apart are the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.license_texts import LONG_MENTIONS, MENTIONS, NOTICES, OPENINGS, TELLING
from sparkwright.llm.words import chunks, find_words, rolling
from sparkwright.session import configure
from sparkwright.sources.tables import read_table

RUN, KEEP, BAND = 3, 2, 12
MATCH = "id {}, license string, wording string, coverage double, matched long, words long, start long, end long"

# Words here are runs of letters and digits; bytes of other than ASCII characters count as letters.
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass
class Index:
    names: list[tuple[str, str]]
    words: list[np.ndarray]
    keys: np.ndarray  # sorted fingerprints, with the template and the word of each
    owner: np.ndarray
    place: np.ndarray
    telling: list[tuple[dict[int, str], int, set[str]]]  # telling words, how far behind a match they count, and the template's own

    def same_variant(self, t: int, text: np.ndarray, found: list[int]) -> bool:
        words, behind, own = self.telling[t]
        return not words or {words[w] for w in text[found[0]:found[-1] + 1 + behind].tolist() if w in words} == own


def winnow(runs: np.ndarray, keep: int = KEEP) -> np.ndarray:
    """Places of the smallest hash among every ``keep`` neighbours."""
    if len(runs) <= keep:
        return np.array([int(runs.argmin())]) if len(runs) else np.zeros(0, dtype=np.int64)
    view = np.lib.stride_tricks.sliding_window_view(runs, keep)
    return np.unique(view.argmin(axis=1) + np.arange(len(view)))


def _telling(name: str, template: np.ndarray) -> tuple[dict[int, str], int, set[str]]:
    listed, behind = next((t for part, t in TELLING.items() if part in name), ("", 0))
    spelt = {spelling: group for group in listed.split() for spelling in group.split("|")}
    words = dict(zip(find_words(pa.array(list(spelt), pa.string()), True, _LETTERS).hash.tolist(), spelt.values()))
    return words, behind, {words[w] for w in template.tolist() if w in words}


def build_index(templates: dict[tuple[str, str], str]) -> Index:
    """Inverted index of the templates, given as (licence, kind of wording) -> text."""
    words = find_words(pa.array(list(templates.values()), pa.string()), True, _LETTERS)
    own = [words.hash[a:b] for a, b in zip(words.first, words.first[1:])]
    rows = [(key, t, p) for t, w in enumerate(own) for runs in [rolling(w, RUN)] for p in winnow(runs).tolist() for key in [runs[p]]]
    rows.sort()
    keys, owner, place = zip(*rows) if rows else ((), (), ())
    return Index(list(templates), own, np.array(keys, np.uint64), np.array(owner, np.int64), np.array(place, np.int64),
                 [_telling(name, w) for (name, _), w in zip(templates, own)])


def align(template: np.ndarray, text: np.ndarray, at: int, band: int = BAND) -> list[int]:
    """Places in ``text`` of the longest common subsequence with the template laid at ``at``."""
    n, wide = len(template), 2 * band + 1
    best = np.zeros((n + 1, wide + 1), dtype=np.int64)  # column d: text place at + i + d - band
    for i in range(n):
        places = at + i - band + np.arange(wide)
        inside = (places >= 0) & (places < len(text))
        equal = inside & (text[np.clip(places, 0, max(len(text) - 1, 0))] == template[i])
        best[i + 1, :wide] = np.maximum.accumulate(np.maximum(best[i, :wide] + equal, best[i, 1:]))
    found, i, d = [], n, wide - 1
    while i and best[i, d]:
        if d and best[i, d] == best[i, d - 1]:
            d -= 1
        elif best[i, d] == best[i - 1, d + 1]:
            i, d = i - 1, d + 1
        else:
            found.append(at + i - 1 - band + d)
            i -= 1
    return found[::-1]


def _scan(index: Index, least: float):
    quick = np.zeros(1 << 16, dtype=bool)
    quick[(index.keys & np.uint64(0xFFFF)).astype(np.int64)] = True

    def matches(text: np.ndarray, hits: np.ndarray, runs: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        done: dict[int, int] = {}
        for hit in hits.tolist():
            a, b = np.searchsorted(index.keys, runs[hit], "left"), np.searchsorted(index.keys, runs[hit], "right")
            for k in range(a, b):
                t = int(index.owner[k])
                if hit >= done.get(t, 0):
                    found = align(index.words[t], text, hit - int(index.place[k]))
                    if len(found) >= least * len(index.words[t]):
                        done[t] = found[-1] + 1
                        if index.same_variant(t, text, found):
                            yield t, found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                words = find_words(part.column(1), True, _LETTERS)
                runs = rolling(words.hash, RUN)
                likely = np.flatnonzero(quick[(runs & np.uint64(0xFFFF)).astype(np.int64)])
                likely = likely[np.isin(runs[likely], index.keys)]
                docs = np.searchsorted(words.first, likely, "right") - 1
                rows, texts = [], {}
                for d in np.unique(docs).tolist():
                    a, b = int(words.first[d]), int(words.first[d + 1])
                    own = likely[(docs == d) & (likely <= b - RUN)] - a
                    found = sorted(matches(words.hash[a:b], own, runs[a:b]), key=lambda m: (-len(m[1]), m[0]))
                    taken: list[tuple[int, int]] = []
                    for t, places in found:  # wording inside a longer match belongs to that match
                        if any(places[0] < y and x <= places[-1] for x, y in taken):
                            continue
                        taken.append((places[0], places[-1] + 1))
                        text = texts.setdefault(d, part.column(1)[d].as_py().encode())
                        origin = int(words.start[a]) - len(text) + len(text[_lead(text):])
                        start, end = int(words.start[a + places[0]]) - origin, int(words.end[a + places[-1]]) - origin
                        total = len(index.words[t])
                        rows.append((part.column(0)[d].as_py(), *index.names[t], len(places) / total, len(places), total,
                                     len(text[:start].decode()), len(text[:end].decode())))
                if rows:
                    kinds = [part.column(0).type, pa.string(), pa.string(), pa.float64(), *[pa.int64()] * 4]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                     ["id", "license", "wording", "coverage", "matched", "words", "start", "end"])
    return run


def _lead(text: bytes) -> int:
    """Bytes before the first letter or digit."""
    return int(np.argmax(_LETTERS[np.frombuffer(text, dtype=np.uint8)]))


def license_scan(docs: DataFrame, templates: dict[tuple[str, str], str] | None = None, id_col: str = "doc_id",
                 text_col: str = "text", least: float = 0.8) -> DataFrame:
    """Licence wording in whole texts: one row per place with at least ``least`` of a template's words.

    ``coverage`` is the matched part of the template, ``start`` and ``end`` are character places in
    the text. Of overlapping matches the one with most words stays. Null and empty texts match
    nothing; repeated rows match each. Other columns are ignored.
    """
    configure(docs.sparkSession)
    if templates is None:
        kinds = {"notice": NOTICES, "opening": OPENINGS, "mention": MENTIONS, "long mention": LONG_MENTIONS}
        templates = {(name, kind): text for kind, texts in kinds.items() for name, text in texts.items()}
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_scan(build_index(templates), least), MATCH.format(rows.schema["id"].dataType.simpleString()))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices and mentions in all documents, with coverage and character span."""
    return license_scan(read_table(spark, base_dir, "documents")).withColumnRenamed("id", "doc_id")
