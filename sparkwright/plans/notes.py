"""Customer-service notes: word counts, and batch inference with a caller's model or one trained on tagged notes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.session import work_dir
from sparkwright.sources.tables import read_table


def word_counts(notes: DataFrame, min_count: int = 1) -> DataFrame:
    """Occurrences per (brand, word): lower-cased, split on runs of white space, punctuation kept."""
    words = notes.select("brand_id", F.explode(F.split(F.lower("note_text"), r"\s+")).alias("word"))
    return (words.where(F.col("word") != "").groupBy("brand_id", "word")
            .agg(F.count(F.lit(1)).alias("word_count")).where(F.col("word_count") >= min_count))


def apply_model(df: DataFrame, text_col: str, model: Callable[[pd.Series], pd.DataFrame], output_schema: str,
                keep: list[str]) -> DataFrame:
    """Run ``model`` (pandas Series of texts → DataFrame of typed outputs) over Arrow batches.

    ``mapInPandas`` hands the model whole column batches, so the model is loaded and called once per
    batch, not once per row; the output schema is declared, never inferred.
    """
    schema = ", ".join([f"{c} {t}" for c, t in ((f.name, f.dataType.simpleString())
                                                 for f in df.select(*keep).schema.fields)]) + ", " + output_schema

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = model(b[text_col]).reset_index(drop=True)
            yield pd.concat([b[keep].reset_index(drop=True), out], axis=1)

    return df.select(*keep, text_col).mapInPandas(run, schema)


# A small keyword model standing in for a caller's classifier: topics and their cue words,
# and sentiment cue words.
TOPIC_CUES = {
    "refund": ["refund", "remboursement", "reembolso", "rückerstattung", "double charge"],
    "delivery": ["delivery", "parcel", "livraison", "entrega", "lieferung", "address"],
    "app": ["app", "crash", "checkout", "login"],
    "account": ["account", "loyalty", "identity", "merge"],
}
NEGATIVE_CUES = ["complain", "crash", "damaged", "delayed", "angry", "wrong", "double charge"]
POSITIVE_CUES = ["thank", "resolved", "happy", "great", "merci", "gracias", "danke"]

CLASSIFY_SCHEMA = "topic string, sentiment string, confidence double"


def keyword_model(texts: pd.Series) -> pd.DataFrame:
    """A small keyword model standing in for a caller's classifier: topic, sentiment, confidence."""
    low = texts.fillna("").str.lower()
    scores = pd.DataFrame({t: sum(low.str.count(c) for c in cues) for t, cues in TOPIC_CUES.items()})
    total = scores.sum(axis=1)
    topic = scores.idxmax(axis=1).where(total > 0, "other")
    neg = sum(low.str.count(c) for c in NEGATIVE_CUES)
    pos = sum(low.str.count(c) for c in POSITIVE_CUES)
    sentiment = pd.Series("neutral", index=low.index).mask(neg > pos, "negative").mask(pos > neg, "positive")
    conf = (scores.max(axis=1) / total.where(total > 0, 1)).astype(float)
    return pd.DataFrame({"topic": topic.values, "sentiment": sentiment.values, "confidence": conf.values})


def classify_notes(notes: DataFrame, model=keyword_model, schema: str = CLASSIFY_SCHEMA) -> DataFrame:
    """Every note with the model's typed result struct."""
    return apply_model(notes, "note_text", model, schema, ["note_id"]).select(
        "note_id", F.struct(*[F.col(c.split()[0]) for c in schema.split(", ")]).alias("result"))


# --- a model trained on hand-given tags -----------------------------------------------------------

HELD_OUT = 5  # one tagged note in so many is kept for scoring


def tagged_notes(notes: DataFrame, labels: DataFrame) -> DataFrame:
    """Notes with their hand-given ``topic`` and ``sentiment``, cleaned, and whether they are ``held_out`` of training."""
    clean = lambda c: F.lower(F.trim(c))
    tags = labels.select("note_id", clean("topic").alias("topic"), clean("sentiment").alias("sentiment"))
    return notes.join(tags, "note_id").withColumn("held_out", F.pmod(F.xxhash64("note_id"), F.lit(HELD_OUT)) == 0)


def _words(notes: DataFrame) -> DataFrame:
    """Words of each note; digits say nothing about the topic."""
    return notes.withColumn("_words", F.filter(F.split(F.lower(F.coalesce("note_text", F.lit(""))), r"[^\p{L}]+"), lambda w: w != ""))


def train_note_model(tagged: DataFrame, target: str) -> PipelineModel:
    """Logistic regression of a tag on the shares of words in a note; notes without the tag are left out.

    The fitted model is saved and read again: without its training summary, only the model goes to the tasks.
    """
    stages = [StringIndexer(inputCol=target, outputCol="_label", stringOrderType="alphabetAsc"),
              HashingTF(inputCol="_words", outputCol="_counts", numFeatures=1 << 12), Normalizer(inputCol="_counts", outputCol="_features"),
              LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_class", probabilityCol="_chances", regParam=0.02, maxIter=80)]
    fitted = Pipeline(stages=stages).fit(_words(tagged.where(F.col(target).isNotNull())))
    path = work_dir(tagged.sparkSession, f"note-{target}")
    names = IndexToString(inputCol="_class", outputCol=f"found_{target}", labels=fitted.stages[0].labels)
    PipelineModel([*fitted.stages[1:], names]).write().save(path)
    return PipelineModel.load(path)


def tag_notes(notes: DataFrame, models: dict[str, PipelineModel]) -> DataFrame:
    """Every note with ``result``: for each trained tag its most likely value, and the topic's probability."""
    found = _words(notes)
    chances = []
    for target, model in models.items():
        found = model.transform(found).withColumn(f"chance_{target}", F.array_max(vector_to_array("_chances")))
        found = found.drop("_counts", "_features", "rawPrediction", "_chances", "_class")
        chances.append(F.col(f"chance_{target}"))
    return found.select("note_id", F.struct(*(F.col(f"found_{t}").alias(t) for t in models), chances[0].alias("confidence")).alias("result"))


def accuracy(found: DataFrame, tagged: DataFrame, target: str) -> float:
    """Share of held-out notes whose tag was found."""
    both = found.join(tagged.where("held_out").where(F.col(target).isNotNull()).select("note_id", target), "note_id")
    return both.agg(F.avg((F.col(f"result.{target}") == F.col(target)).cast("double"))).first()[0]


def care_note_word_counts(spark: SparkSession, src: str) -> DataFrame:
    """Word counts per brand over all care notes."""
    return word_counts(read_table(spark, src, "care_notes"))


def care_note_classify(spark: SparkSession, src: str) -> DataFrame:
    """Topic and sentiment of every care note, by models trained on the notes that were tagged by hand."""
    notes = read_table(spark, src, "care_notes")
    training = tagged_notes(notes, read_table(spark, src, "care_note_labels")).where("NOT held_out")
    return tag_notes(notes, {target: train_note_model(training, target) for target in ("topic", "sentiment")})


CARE_NOTE_WORD_COUNTS_SQL = """
SELECT brand_id, word, count(*) AS word_count FROM (
  SELECT brand_id, unnest(regexp_split_to_array(lower(note_text), '\\s+')) AS word FROM care_notes
) WHERE word <> '' GROUP BY 1, 2 HAVING count(*) >= 1
"""
