"""SentencePiece rebuilding and fertility rules, on test tables and small made-up rows."""

from __future__ import annotations

import os
import random
import re

import sentencepiece
import numpy as np
from pyspark.sql import functions as F

from sparkwright.llm.fertility import document_fertility_rules, fertility_rules
from sparkwright.llm.pieces import Pieces, decode_pieces, encode_pieces, load_pieces, model_file

ODD = ["", " ", "  a  b ", "x\n\n y", "日本語 テスト", "😀 é\x00", "<s> </s> <0x41>", "\t tab\r\n", "a" * 5000, "a▁b", None, "naïve " * 3000]


def test_same_pieces_as_the_reference_library():
    model = model_file()
    texts = [t or "" for t in ODD]
    ids, same = load_pieces(model).encode(texts)
    assert [i.tolist() for i in ids] == sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)
    assert all(same)


def test_a_marker_alone_leaves_other_words_their_pieces():
    """A text that ends in one space gives a marker alone, which joins the marker of a digit or a rare letter."""
    model = model_file()
    pieces = Pieces(model)
    pieces._learn(new := dict.fromkeys(["▁end", "▁", "▁7", "▁ñu", "▁word"], b""))
    pieces._known.update(new)
    texts = ["end ", "7 ñu word", "word 7"]
    ids, same = pieces.encode(texts)
    assert [i.tolist() for i in ids] == sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)
    assert all(same)


def test_comparison_sees_wrong_pieces_of_a_known_word():
    pieces = Pieces(model_file())
    pieces.encode(["one two"])
    pieces._known["▁two"] = pieces._known["▁one"]
    assert pieces.encode(["one two", "one"])[1] == [False, True]


def test_round_trip_of_whole_documents(spark, sf):
    docs = spark.read.parquet(os.path.join(sf, "documents.parquet"))
    coded = encode_pieces(docs, model_file())
    assert coded.where("not same").count() == 0
    back = decode_pieces(coded, model_file()).withColumnRenamed("text", "decoded")
    assert docs.join(back, F.col("doc_id") == F.col("id")).where(F.col("text").eqNullSafe(F.col("decoded"))).count() == docs.count()


def test_decoding_equals_the_library(spark):
    """Random pieces, most of them bytes, whose sequences are often broken."""
    pieces, rng = load_pieces(model_file()), np.random.default_rng(1)
    octets = np.flatnonzero(pieces.is_byte)
    ids = [np.where(rng.random(n) < 0.6, rng.choice(octets, n), rng.integers(0, len(pieces.pieces), n)).astype(np.int32) for n in range(60) for _ in range(20)]
    ids += [np.array(i, np.int32) for i in pieces.piece_ids(["é ü", " a", "日本語 \U0001F600", ""])]
    assert pieces.decode(ids) == pieces.tokenizer.decode_batch([i.tolist() for i in ids], skip_special_tokens=False)


def test_odd_rows_encode_and_decode(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)] + [(0, ""), (None, "x")], "doc_id long, text string").withColumn("ids", F.lit(1))
    rows = encode_pieces(docs, model_file(), back=True).collect()
    assert len(rows) == len(ODD) + 2
    for r in rows:
        if r.id is not None:  # the marker itself reads as a space
            assert r.decoded == (ODD[r.id] and ODD[r.id].replace("▁", " "))
    assert encode_pieces(docs.where("false"), model_file()).count() == 0


def _plain(text):
    words = re.findall("[^\x20\x09-\x0D]+", text or "")
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def test_measures_match_a_plain_count_and_good_documents_stay(spark, sf):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf, "documents.parquet")).collect()}
    good = {r.doc_id for r in spark.read.parquet(os.path.join(sf, "labels.parquet")).where("quality = 1").collect()}
    rows = document_fertility_rules(spark, sf).collect()
    for r in [r for r in rows if r.n_words < 1500]:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _plain(texts[r.doc_id])
    judged = [r for r in rows if not r.base_failed]
    stay = [r.kept for r in judged if r.doc_id in good]
    assert sum(stay) >= 0.98 * len(stay)
    assert any(not r.kept for r in judged)


def test_labelled_junk_of_every_language_goes(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "quality")
    langs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    judged = document_fertility_rules(spark, folder).where("not base_failed").join(labels, "doc_id").join(langs, "doc_id")
    found = {(r.lang, r.quality): r.stay for r in judged.groupBy("lang", "quality").agg(F.avg(F.col("kept").cast("int")).alias("stay")).collect()}
    assert len(found) == 8
    for (_, quality), stay in found.items():
        assert stay >= 0.99 if quality else stay <= 0.02


def test_junk_of_a_language_with_few_documents_goes(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).join(spark.read.parquet(os.path.join(folder, "labels.parquet")), "doc_id")
    docs = docs.where("n_chars between 1000 and 5000").select("doc_id", "text", "lang", "quality")
    few = docs.where("lang = 'es' and quality = 1").orderBy("doc_id").limit(12).union(docs.where("lang = 'es' and quality = 0").orderBy("doc_id").limit(8))
    rng = random.Random(5)
    kana = "".join(chr(rng.randrange(0x3042, 0x3093)) + " " * (i % 3 == 2) for i in range(900))  # made up for the test
    few = few.union(spark.createDataFrame([(-1, kana, "ja", 1)], few.schema)).cache()
    many = few.union(docs.where("lang = 'fr' and quality = 1").orderBy("doc_id").limit(60))
    for table in (few, many):
        found = fertility_rules(table, model_file()).where("not base_failed").join(few, F.col("id") == F.col("doc_id")).collect()
        assert {r.quality for r in found} == {0, 1} and -1 in {r.id for r in found}
        assert all(r.kept == bool(r.quality) for r in found)


def test_rules_on_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(ODD)], "doc_id long, text string, lang string").withColumn("words", F.lit(1))
    found = {r.id: r for r in fertility_rules(docs, model_file()).collect()}
    assert len(found) == len(ODD) and not any(r.kept for r in found.values())
    assert found[11].words == 3000 and found[11].repeat_words == 3000
    assert fertility_rules(docs.where("false"), model_file()).count() == 0
