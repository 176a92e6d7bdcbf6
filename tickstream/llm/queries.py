"""Queries over the tables of a data folder, each applying one corpus operator to a whole table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.boilerplate import remove_boilerplate
from tickstream.llm.decontamination import benchmark_matches
from tickstream.llm.divergence import audit_sources
from tickstream.llm.language import fit_languages, identify_languages
from tickstream.llm.masked_lm import count_words, score_documents, train_network
from tickstream.llm.near_duplicates import near_duplicates
from tickstream.llm.neighbours import nearest_vectors
from tickstream.llm.packing import pack_documents
from tickstream.llm.privacy import find_personal_data
from tickstream.llm.quality import assess_quality, bucket_weights
from tickstream.llm.sharding import shuffle_into_shards
from tickstream.llm.tables import held_out, read_table
from tickstream.llm.toxicity import fit_toxicity, score_toxicity
from tickstream.llm.vector_codes import encode_vectors


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled texts of four fifths of them."""
    documents = read_table(spark, folder, "documents")
    return identify_languages(documents.select("doc_id", "text"), fit_languages(documents)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and a verdict for every document; texts labelled as good are the trusted ones."""
    documents = read_table(spark, folder, "documents")
    trusted = read_table(spark, folder, "labels").where("quality = 1")
    return assess_quality(documents, bucket_weights(documents, trusted))


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that five or more sources share."""
    return remove_boilerplate(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of copies that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, percent=85)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from four fifths of the labels."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, read_table(spark, folder, "labels"))
    return score_toxicity(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers, and words that disclose them, in every document."""
    return find_personal_data(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain a benchmark item, also with other numbers, names or units."""
    return benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def masked_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The pseudo-likelihood of every document under a network trained on all of them."""
    documents = read_table(spark, folder, "documents")
    vocabulary = count_words(documents)
    return score_documents(documents, vocabulary, train_network(documents, vocabulary))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, moved whole into eight shards with row counts at most one apart, and the size and checksum of each text there."""
    return shuffle_into_shards(read_table(spark, folder, "documents"), 8).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of each whose id is divisible by 20, by inner product."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_vectors(embeddings.where("vec_id % 20 = 0"), embeddings, 20)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as 16 codebook entries, with its error and the error of all embeddings of its label."""
    coded, books = encode_vectors(read_table(spark, folder, "embeddings"), keep=("label",))
    rows = coded.select(
        "vec_id", "label", F.concat_ws("", F.transform("entry", lambda k: F.lower(F.lpad(F.hex(k), 2, "0")))).alias("code"),
        F.aggregate("distance", F.lit(0).cast("long"), lambda total, x: total + x).alias("error"))
    totals = rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return rows.join(totals, F.col("label").eqNullSafe(F.col("_label")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How each source differs from the others of its language, and by which terms from the language."""
    return audit_sources(read_table(spark, folder, "documents"))
