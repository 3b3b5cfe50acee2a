"""Corpus pipeline: raw documents to encoded training text, stage by stage.

Each stage works on all that the one before kept and is written as Parquet before the next reads it,
so a run can lose executors at any time. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.exact_duplicates import exact_duplicates
from sparkwright.llm.fertility import fertility_rules
from sparkwright.llm.mixing import mix_sources, weights_by_rank
from sparkwright.llm.near_duplicates import near_duplicates
from sparkwright.llm.pieces import encode_pieces, model_file
from sparkwright.session import stored
from sparkwright.sources.tables import read_table


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is listed; a document without an id can't be told apart and goes."""
    return docs.join(ids.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi").select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the word rules and the tokeniser-fertility bands of their language."""
    return _only(docs, fertility_rules(docs, model_file()).where("kept"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, the smallest id; of rows that repeat it, one."""
    kept = _only(docs, exact_duplicates(docs).where("kept"))
    mark = F.xxhash64(F.coalesce("text", F.lit("")))
    return kept.withColumn("_mark", mark).dropDuplicates(["doc_id", "_mark"]).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return _only(docs, near_duplicates(docs, percent=80).where("id = component"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words follow the weights 5, 2, 1, repeating."""
    copies = mix_sources(docs, weights_by_rank(docs, "source", (5, 2, 1))).where("copies > 0").select(
        "id", "copies").dropDuplicates(["id"])
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return rows.join(copies, F.col("row.doc_id") == F.col("id")).select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document of the mix, and whether the SentencePiece library gives the ``same``."""
    return encode_pieces(docs, model_file()).select(F.col("id").alias("doc_id"), F.size("ids").alias("n_pieces"), "ids", "same")


STAGES = [
    ("quality rules", quality_rules),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
