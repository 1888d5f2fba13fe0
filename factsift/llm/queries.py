"""The corpus operators as queries over a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factsift.llm import (
    decontamination,
    filter_audit,
    near_duplicates,
    packing,
    pseudonyms,
    quality,
    repeated_bytes,
    repeated_passages,
    squares_packing,
    token_alignment,
    toxicity,
    url_lists,
    vector_search,
)
from factsift.llm.training_sample import MissingLabels
from factsift.sources.tables import read_table

#: Secret for pseudonyms of the sample tables; a production job passes its own.
SAMPLE_KEY = "sample corpus"
TOXIC_FROM = 0.7
GOOD_FROM = 0.3


def listed_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every web capture with the block lists that it was on when it was fetched."""
    return url_lists.listed_captures(read_table(spark, folder, "captures"), read_table(spark, folder, "block_entries"))


def remainder(divisor: int) -> F.Column:
    """A document's place in the split into learning and held-out rows."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The network trained on the learning two thirds of the labelled documents."""
    labels = read_table(spark, folder, "labels").where(remainder(3) != 1)
    return toxicity.fit_on(read_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: score, common decision, and the decision by its language's threshold.

    Without labelled texts of both kinds every document scores 0.5.
    """
    docs = read_table(spark, folder, "documents")
    try:
        model = toxicity_model(spark, folder)
    except MissingLabels:
        model = toxicity.untrained()
    scored = toxicity.score_texts(docs, model)
    return scored.select(
        "doc_id",
        (remainder(3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        F.col("toxic").alias("toxic_for_language"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a machine trained on the learning four fifths of the labelled ones.

    Without labelled texts of both kinds every document scores 0.5.
    """
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(remainder(5) != 0)
    try:
        model = quality.fit_on(docs, labels)
    except MissingLabels:
        model = quality.untrained()
    return quality.score_texts(docs, model).select(
        "doc_id", (remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found in each document that holds any."""
    return decontamination.matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products for every fiftieth vector, against all others."""
    return vector_search.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document stands, with a checksum of its ids."""
    pieces = packing.pack(read_table(spark, folder, "documents"), packing.read_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document once passages of 20 words seen earlier are removed."""
    kept = repeated_passages.without_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document once byte strings of 400 that occur elsewhere are removed."""
    kept = repeated_bytes.removed_bytes(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return kept.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's near-duplicate class at 85 % of equal three-word shingles."""
    return near_duplicates.classes(read_table(spark, folder, "documents"), words_each=3, percent=85)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their personal values replaced, and how many each held."""
    docs = read_table(spark, folder, "documents").withColumn("personal_values", pseudonyms.value_count("text"))
    return pseudonyms.pseudonymised(docs, SAMPLE_KEY)


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in each document, with a digest of its groups."""
    found = token_alignment.align(read_table(spark, folder, "documents"), token_alignment.read_vocabularies())
    digest = F.when(F.col("n_groups") == 0, "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order of the filters."""
    failures = filter_audit.text_failures(read_table(spark, folder, "documents"))
    rows = filter_audit.labelled(failures, read_table(spark, folder, "labels"))
    return filter_audit.interactions(rows, "source", "ABCDE", ["good", "toxic"])


def whole_documents_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands in sequences of 2048 tokens, cut only if it is longer."""
    pieces = squares_packing.pack_whole(read_table(spark, folder, "documents"), packing.read_vocabulary())
    return pieces.select(
        "doc_id", F.col("piece").cast("int").alias("piece"), "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
