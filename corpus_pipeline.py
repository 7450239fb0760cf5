"""From raw documents to packed training sequences.

Every stage takes the session, the documents that the stage before it kept, and
the corpus folder. It returns documents, the last one packed pieces. Between
stages the documents are written to the shared work folder and read again, so a
lost executor repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import exact_dedup, jobs, ngram_join, personal_data, quality_classifier
from changeflow.llm.common import match_ids, stored, with_row_keys


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents, unchanged, whose row key is not among the rejected ones."""
    place = lambda rows: rows.withColumn("_place", F.struct("_row.file", "_row.place"))  # never null, unlike an id
    gone = stored(place(rejected).select("_place"), "rejected-rows")
    return match_ids(place(docs), gone, "_place", "left_anti").drop("_row", "_place")


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; each row is judged by its own text."""
    docs = with_row_keys(docs, "_row")
    labels = jobs.table(spark, base, "labels").filter(~quality_classifier.held_out("doc_id", 5, 0))
    scores = quality_classifier.score(docs, quality_classifier.train(docs, labels), "_row")
    return _without(docs, scores.filter(F.col("score") < jobs.GOOD_SCORE))


def drop_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one row of each text, also of rows that repeat an id."""
    docs = with_row_keys(docs, "_row")
    return _without(docs, exact_dedup.deduplicate(docs, "_row").filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one row of each group that shares most of its five-word shingles."""
    docs = with_row_keys(docs, "_row")
    return _without(docs, ngram_join.similar_groups(docs, id_column="_row").filter("_row <> component_id"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data by its kind, and correct the number of characters where it is given."""
    clean = personal_data.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut the documents' tokens into training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents of a corpus folder."""
    docs = jobs.table(spark, base, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base)
