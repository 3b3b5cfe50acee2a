"""Quality rules from tokeniser fertility: how a public vocabulary copes with a text.

Prose of a language takes a steady number of characters per token, few bytes outside the vocabulary,
varied tokens and few without a letter or digit. Symbol noise, lists of words, shouting, binary rests
and repetition leave those bands. The bands of a language come from its own documents: median plus or
minus ``WIDTHS`` robust deviations, taken a second time without the documents outside the first bands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.pieces import load_pieces, model_file
from sparkwright.llm.words import chunks, find_words, rolling
from sparkwright.session import configure, stored
from sparkwright.sources.tables import read_table

# Robust deviations, set on documents labelled good or bad in four languages; one width suits all of them.
WIDTHS = {"chars_per_token": 8.0, "byte_share": 6.0, "entropy": 6.0, "symbol_share": 8.0}
LEAST_DOCUMENTS = 30  # a language with fewer documents takes the bands of its script
MOST_SYMBOLS = 0.17  # limit for a script with fewer documents; labelled prose stays below 0.13, noise and word lists above 0.20
SYMBOLS = b"#*$%&|<>"
SCRIPTS = ["none", "Latin", "Greek", "Cyrillic", "Armenian", "Hebrew", "Arabic", "South Asian", "East Asian", "Korean"]
_SCRIPT = np.zeros(256, dtype=np.int64)  # script by the first byte of a character in UTF-8
for _code, _first, _last in [(1, 65, 90), (1, 97, 122), (1, 0xC3, 0xC9), (2, 0xCD, 0xCF), (3, 0xD0, 0xD3), (4, 0xD4, 0xD5), (5, 0xD6, 0xD7),
                             (6, 0xD8, 0xDB), (7, 0xE0, 0xE0), (8, 0xE3, 0xE9), (9, 0xEA, 0xED)]:
    _SCRIPT[_first:_last + 1] = _code

_SCHEMA = ("id {}, language string, words long, word_chars long, symbols long, dup_lines long, repeat_words long, tokens long, "
           "chars_per_token double, byte_share double, entropy double, symbol_share double, "
           "script string")


def _repeated_lines(text: str) -> int:
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if line.strip(" \t\x0b\x0c\r"):
            repeated += line in seen
            seen.add(line)
    return repeated


def _repeated_words(triples: np.ndarray, words: int) -> int:
    """Words inside three-word windows that stand twice or more in the text."""
    if len(triples) < 2:
        return 0
    order = np.argsort(triples, kind="stable")
    equal = triples[order][1:] == triples[order][:-1]
    cover = np.zeros(words + 1, dtype=np.int64)
    twice = np.zeros(len(triples), dtype=bool)
    twice[order[1:][equal]] = twice[order[:-1][equal]] = True
    cover[:len(triples)] += twice
    cover[3:3 + len(triples)] -= twice[:len(cover) - 3]
    return int((np.cumsum(cover)[:words] > 0).sum())


def _entropy(ids: np.ndarray) -> float:
    share = np.unique(ids, return_counts=True)[1] / max(len(ids), 1)
    return float(-(share * np.log2(share)).sum())


def _script(data: np.ndarray) -> str:
    """Script of most characters of a text."""
    counts = np.bincount(data, minlength=256)
    return SCRIPTS[int(np.bincount(_SCRIPT[1:], counts[1:], len(SCRIPTS))[1:].argmax()) + 1] if counts[_SCRIPT > 0].any() else SCRIPTS[0]


def _measured(model: bytes):
    symbol = np.zeros(256, dtype=bool)
    symbol[list(SYMBOLS)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in batches:
            for part in chunks(batch, "text"):
                texts = [t or "" for t in part.column(2).to_pylist()]
                words = find_words(part.column(2))
                triples = rolling(words.hash, 3)
                encoded = pieces.piece_ids(texts)
                rows, at = [], 0
                for text, ids, a, b in zip(texts, encoded, words.first[:-1].tolist(), words.first[1:].tolist()):
                    end = at + len(text.encode())
                    data, at = words.data[at:end], end
                    blanks = np.count_nonzero((data == 32) | ((data > 8) & (data < 14)))
                    n = max(len(ids), 1)
                    rows.append((b - a, len(text) - blanks, np.count_nonzero(symbol[data]), _repeated_lines(text),
                                 _repeated_words(triples[a:max(a, b - 2)], b - a), len(ids), len(text) / n,
                                 np.count_nonzero(pieces.is_byte[ids]) / n, _entropy(ids), np.count_nonzero(pieces.is_symbol[ids]) / n, _script(data)))
                names = ["words", "word_chars", "symbols", "dup_lines", "repeat_words", "tokens", "chars_per_token", "byte_share", "entropy",
                         "symbol_share", "script"]
                kinds = [pa.int64()] * 6 + [pa.float64()] * 4 + [pa.string()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *[pa.array(c, k) for c, k in zip(zip(*rows), kinds)]],
                                                 ["id", "language", *names])
    return run


def _bands(measured: DataFrame, by: str) -> DataFrame:
    """Edges of the bands of each group with enough documents: ``by_<by>, <by>_edges``."""
    quartiles = [F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(c) for c in WIDTHS]
    bands = measured.groupBy(by).agg(F.count("*").alias("n"), *quartiles).where(F.col("n") >= LEAST_DOCUMENTS)

    def edge(name: str, sign: int):
        return F.col(name)[1] + sign * WIDTHS[name] * (F.col(name)[2] - F.col(name)[0]) / 1.349

    return bands.select(F.col(by).alias(f"by_{by}"), F.struct(
        edge("chars_per_token", -1).alias("fewest_chars"), edge("chars_per_token", 1).alias("most_chars"),
        F.greatest(edge("byte_share", 1), F.lit(0.1)).alias("most_bytes"), edge("entropy", -1).alias("least_entropy"),
        F.greatest(edge("symbol_share", 1), F.lit(0.1)).alias("most_symbols")).alias(f"{by}_edges"))


def _judged(measured: DataFrame, chosen: str) -> DataFrame:
    """Add the edges that hold for each document, from the documents that ``chosen`` selects, and ``kept``."""
    joined = measured
    for by in ("language", "script"):
        joined = joined.join(_bands(measured.where(chosen), by), F.col(by).eqNullSafe(F.col(f"by_{by}")), "left")
    joined = joined.select(*measured.columns, F.coalesce("language_edges", "script_edges").alias("edges")).select(*measured.columns, "edges.*")
    joined = joined.withColumn("most_symbols", F.coalesce("most_symbols", F.lit(MOST_SYMBOLS)))
    outside = (~F.col("chars_per_token").between(F.col("fewest_chars"), F.col("most_chars")) | (F.col("byte_share") > F.col("most_bytes"))
               | (F.col("entropy") < F.col("least_entropy")) | (F.col("symbol_share") > F.col("most_symbols")))
    return joined.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(outside, F.lit(False)))


def fertility_rules(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang") -> DataFrame:
    """Measure every whole text and judge it: ``id, language``, the measures, ``base_failed, kept``.

    A document fails the base rules with under 50 words, or when over half of its words lie in
    repeated three-word windows. Of the others it is kept when characters per token lie in its
    language's band, and byte share, symbol share and token entropy on the right side of theirs. The
    byte and symbol bands are never narrower than one token in ten. A language with few documents has
    the bands of its script, and a script with few only a fixed limit of symbols. Null texts count as empty and fail; a null language is one of its own. One row per input row; other columns are ignored.
    """
    configure(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(language_col).cast("string").alias("language"), F.col(text_col).cast("string").alias("text"))
    measured = stored(rows.mapInArrow(_measured(model), _SCHEMA.format(rows.schema["id"].dataType.simpleString())), "fertility")
    measured = measured.withColumn("base_failed", (F.col("words") < 50) | (100 * F.col("repeat_words") > 50 * F.col("words")))
    first = _judged(measured, "not base_failed").select(*measured.columns, F.col("kept").alias("inside"))
    return _judged(first, "inside").drop("inside")


def document_fertility_rules(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Word statistics of every document and whether it passes the fertility bands of its language."""
    judged = fertility_rules(read_table(spark, base_dir, "documents"), model_file(model_path))
    return judged.select(F.col("id").alias("doc_id"), F.col("words").alias("n_words"), "word_chars", F.col("symbols").alias("n_symbols"),
                         F.col("dup_lines").alias("n_dup_lines"), F.col("repeat_words").alias("n_repeat_words"), "base_failed", "kept",
                         "chars_per_token", "byte_share", "entropy")
