"""The text operators applied to the stored tables of a corpus folder.

Every function takes the session and the folder that holds ``documents.parquet``
and, for those that learn from labels, ``labels.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import (bpe_codec, exact_dedup, language_id, lexical_search, line_dedup, ngram_join, packing, personal_data, prefix_tree,
                            quality_classifier, quality_rules, secret_scan, token_counts)
from changeflow.session import table_path

GOOD_SCORE = 0.3
SEQUENCE_TOKENS = 2048
SEQUENCE_SEGMENTS = 128


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A stored table of the corpus folder."""
    return spark.read.parquet(table_path(base, name))


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file, by default from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's word-level BPE ids and of the text decoded from them."""
    coded = bpe_codec.encode_decode(table(spark, base, "documents"), vocabulary("word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def word_piece_counts(spark: SparkSession, base: str) -> DataFrame:
    """Words and greedy word pieces of every document, with the byte-level vocabulary's pieces."""
    return token_counts.count_pieces(table(spark, base, "documents"), list(packing.byte_pieces(vocabulary("byte_bpe_50k.json"))))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where every document's tokens stand in sequences of at most 2048, with a checksum of each piece's ids."""
    packed = pack_documents(table(spark, base, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Cut documents into pieces and pack these; all tokens bear loss.

    A sequence takes at most 2048 tokens, 2048 of them loss-bearing, and 128 segments.
    Returns a row for each piece with its ``ids``; the pieces of a ``sequence_id`` in
    the order of ``offset`` are the sequence. Pieces are placed without their ids,
    which then join their places by a number of the piece.
    """
    from changeflow.llm.common import stored

    cut = packing.cut_documents(docs, vocabulary("byte_bpe_50k.json"), SEQUENCE_TOKENS)
    pieces = stored(cut.withColumn("piece", F.monotonically_increasing_id()), "pieces")
    requests: dict[str, tuple[Column, int]] = {
        "tokens": (F.col("length"), SEQUENCE_TOKENS),
        "segments": (F.lit(1), SEQUENCE_SEGMENTS),
        "loss_tokens": (F.col("length"), SEQUENCE_TOKENS),
    }
    placed = packing.pack(pieces.drop("ids"), ["doc_id", "start"], requests)
    return packing.wide_ids(placed.join(pieces.select("piece", "ids"), "piece").select(
        "doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"))


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Which documents repeat another one's text, and which copy stays."""
    return exact_dedup.deduplicate(table(spark, base, "documents"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return ngram_join.similar_groups(table(spark, base, "documents"))


def rule_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Text counts of every document, and whether the quality rules keep it."""
    return quality_rules.apply_rules(table(spark, base, "documents"), table(spark, base, "labels"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from two thirds of those with a known one."""
    docs = table(spark, base, "documents")
    apart = quality_classifier.held_out("doc_id", 3, 1)
    found = language_id.identify(docs, language_id.train(docs.filter(~apart)))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    return score_documents(table(spark, base, "documents"), table(spark, base, "documents"), table(spark, base, "labels"))


def score_documents(docs: DataFrame, labelled_docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores and decisions for ``docs``; a score of 0.3 or more counts as good."""
    apart = quality_classifier.held_out("doc_id", 5, 0)
    model = quality_classifier.train(labelled_docs, labels.filter(~apart))
    scores = quality_classifier.score(docs, model)
    return scores.select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def near_duplicate_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of every document that nearly repeat a line elsewhere."""
    return line_dedup.repeated_lines(table(spark, base, "documents"))


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Where every document holds personal data, with a digest of the plain matches."""
    found = personal_data.find(table(spark, base, "documents"))
    counts = [f"n_{kind}" for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2("plain", 256).alias("base_sha256"), "spans")


def prefix_summary(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the conversations' prefix tree, with a digest of the ids that end at each."""
    nodes, ends = prefix_tree.prefix_nodes(turns, conversations)
    digests = prefix_tree.end_digests(ends)
    same = nodes["conv_id"].eqNullSafe(digests["conv_id"]) & (nodes["depth"] == digests["depth"])
    return nodes.join(digests, same, "left").select(
        *(nodes[c] for c in nodes.columns), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(table(spark, base, "documents"), table(spark, base, "benchmark"))


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Where every document holds credentials, with a digest of the plainly recognised ones."""
    found = secret_scan.scan(table(spark, base, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("plain", 256).alias("base_sha256"), "spans", "n_live", "n_copied", "most_repositories")
