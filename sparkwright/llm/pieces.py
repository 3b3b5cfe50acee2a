"""SentencePiece encoding and decoding on the Tokenizers library.

The model's protocol buffer is read here and rebuilt: normaliser, the marker that stands for spaces,
byte-pair merges or unigram scores, and byte fallback. No piece spans from a word into the space after
it, so a text is encoded as its distinct words, each once, in multithreaded batches. The pieces of
whole texts are compared with those that the SentencePiece library makes of the same texts.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
import unicodedata
from collections import ChainMap
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.words import chunks
from sparkwright.session import configure
from sparkwright.sources.tables import read_table

SPACE = "▁"  # the marker that stands for a space inside pieces
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)  # kinds of pieces in the model format
UNIGRAM, BYTE_PAIR = 1, 2  # kinds of models in the model format
REMEMBERED = 64 << 20  # bytes of words and their pieces that a worker keeps

_UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of one protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            value: int | bytes = varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            value, at = data[at:at + size], at + size
        yield tag >> 3, value


class Pieces:
    """A SentencePiece model rebuilt for the Tokenizers library."""

    def __init__(self, model: bytes, threads: int = 2) -> None:
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        import sentencepiece
        from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

        self.pieces: list[tuple[str, float, int]] = []
        trainer, rules = {}, {}
        for number, value in _fields(model):
            if number == 1:
                piece = dict(_fields(value))
                self.pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(_fields(value))
            elif number == 3:
                rules = dict(_fields(value))
        charsmap = rules.get(2, b"")
        self.charsmap = normalizers.Precompiled(charsmap) if charsmap else None
        self.prefix, self.squeeze = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        fallback = bool(trainer.get(35, 0))
        unknown = next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)
        if trainer.get(3, UNIGRAM) == BYTE_PAIR:
            vocabulary = {p: i for i, (p, _, _) in enumerate(self.pieces)}
            normal = {p: s for p, s, kind in self.pieces if kind in (NORMAL, USER_DEFINED)}
            merges = sorted((-score, k, p[:k], p[k:]) for p, score in normal.items() for k in range(1, len(p))
                            if p[:k] in normal and p[k:] in normal)
            core = models.BPE(vocabulary, [m[2:] for m in merges], unk_token=self.pieces[unknown][0], fuse_unk=True,
                              byte_fallback=fallback)
        else:
            core = models.Unigram([p[:2] for p in self.pieces], unknown, fallback)
        self.tokenizer = Tokenizer(core)
        self.tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(_UNIT.pattern), "isolated")
        self.tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()]
                                                   + [decoders.Strip(" ", 1, 0)] * self.prefix)
        self.reference = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_marked = np.array([p.startswith(SPACE) for p, _, _ in self.pieces])
        self.is_byte = np.array([kind == BYTE for _, _, kind in self.pieces])
        self.is_symbol = np.array([kind == NORMAL and p.strip(SPACE) != "" and not any(unicodedata.category(c)[0] in "LMN" for c in p)
                                   for p, _, kind in self.pieces])  # no letter, mark or digit
        self.spelled = [bytes([int(p[3:5], 16)]) if kind == BYTE else p.replace(SPACE, " ").encode() for p, _, kind in self.pieces]
        self._known: dict[str, bytes] = {}
        self._held = 0  # bytes of them

    def units(self, text: str) -> list[str]:
        """The normalised text as words with the space markers before them."""
        if self.charsmap:
            text = self.charsmap.normalize_str(text)
        if self.squeeze:
            text = re.sub(" +", " ", text.strip(" "))
        return _UNIT.findall((SPACE if self.prefix and text else "") + text.replace(" ", SPACE))

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """Piece ids of each text, and whether the SentencePiece library gives the same ones for the whole text."""
        ids = self.piece_ids(texts)
        return ids, [own.tolist() == other for own, other in zip(ids, self.reference.encode(texts, num_threads=1))]

    def piece_ids(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        split = [self.units(t) for t in texts]
        new = {u: b"" for u in set().union(*split) if u not in self._known}
        self._learn(new)
        known = ChainMap(self._known, new)
        size = sum(len(u) * 2 + len(ids) + 100 for u, ids in new.items())
        if self._held + size <= REMEMBERED:  # the first words seen are mostly the frequent ones
            self._known.update(new)
            self._held += size
            known = self._known
        get = known.__getitem__
        return [np.frombuffer(b"".join(map(get, units)), dtype=np.int32) for units in split]

    def _learn(self, new: dict[str, bytes]) -> None:
        """Fill in the pieces of new words, many words to one text."""
        # One marker and more shows where a word begins; a marker alone would join the next word's.
        single = [u for u in new if u[0] == SPACE and u[1:2] not in ("", SPACE)]
        groups = [single[i:i + 64] for i in range(0, len(single), 64)]
        alone = [u for u in new if u[0] != SPACE or u[1:2] in ("", SPACE)]
        for group, ids in zip(groups, self._own_ids(["".join(g) for g in groups])):
            cuts = [*np.flatnonzero(self.is_marked[ids]).tolist(), len(ids)]
            if len(cuts) == len(group) + 1 and cuts[0] == 0:
                new.update((u, ids[a:b].tobytes()) for u, a, b in zip(group, cuts, cuts[1:]))
            else:
                alone += group
        new.update((u, ids.tobytes()) for u, ids in zip(alone, self._own_ids(alone)))

    def _own_ids(self, marked: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=np.int32) for e in self.tokenizer.encode_batch_fast(marked, add_special_tokens=False)]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """Texts of piece ids, from the bytes of each piece."""
        return [self._text(i.tolist()) for i in ids]

    def _text(self, ids: list[int]) -> str:
        try:
            text = b"".join(map(self.spelled.__getitem__, ids)).decode()
        except UnicodeDecodeError:  # the library decides how broken byte sequences read
            return self.tokenizer.decode(ids, skip_special_tokens=False)
        return text[1:] if self.prefix and text.startswith(" ") else text


_LOADED: dict[bytes, Pieces] = {}


def load_pieces(model: bytes) -> Pieces:
    """The rebuilt model, once per worker process."""
    key = hashlib.sha256(model).digest()
    if key not in _LOADED:
        _LOADED[key] = Pieces(model)
    return _LOADED[key]


def model_file(path: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """Content of a model file, by default ``name`` in the folder that TOKENIZER_DIR names.

    It is read once where the job starts and travels with the tasks (a vocabulary has a few MB at most).
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], name)).read_bytes()


def _encoded(model: bytes, back: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in batches:
            for part in chunks(batch, "text"):
                given = part.column(1).to_pylist()
                texts = [t or "" for t in given]
                ids, same = pieces.encode(texts)
                ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                out = [part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))), pa.array(same)]
                if back:
                    out.append(pa.array([None if t is None else d for t, d in zip(given, pieces.decode(ids))], pa.string()))
                yield pa.RecordBatch.from_arrays(out, ["id", "ids", "same", "decoded"][:len(out)])
    return run


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", back: bool = False) -> DataFrame:
    """Encode whole texts: ``id, ids, same``, with ``decoded`` (the text made from the ids) if ``back``.

    ``same`` tells whether the SentencePiece library gives the same pieces for the whole text. Null and empty texts
    have no pieces; null decodes to null. One row per input row; other columns are ignored.
    """
    configure(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_encoded(model, back), f"id {kind}, ids array<int>, same boolean" + ", decoded string" * back)


def decode_pieces(encoded: DataFrame, model: bytes, id_col: str = "id", ids_col: str = "ids") -> DataFrame:
    """Texts of encoded rows: ``id, text``; null ids give null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                ids = [None if i is None else np.array(i, dtype=np.int32) for i in part.column(1).to_pylist()]
                texts = pieces.decode([i if i is not None else np.zeros(0, np.int32) for i in ids])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([None if i is None else t for i, t in zip(ids, texts)], pa.string())], ["id", "text"])

    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string")


def _checked(model: bytes):
    encode = _encoded(model, True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                for out in encode(iter([part])):
                    whole = [a == b for a, b in zip(out.column(3).to_pylist(), part.column(1).to_pylist())]
                    yield pa.RecordBatch.from_arrays([*out.columns[:3], pa.array(whole)], ["id", "ids", "same", "restored"])
    return run


def document_pieces(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, whether both libraries agree on them, and whether they decode to the text."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    out = docs.mapInArrow(_checked(model_file(model_path)), "doc_id long, ids array<int>, same boolean, restored boolean")
    return out.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "same", "restored")
