"""Named jobs of the corpus operators: each takes (spark, folder of tables) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import (exact_copies, fill_in_middle, mixing, near_copies, packing, personal_data, placement, quality,
                         toxicity, web_archive)
from tidings.session import new_state_dir
from tidings.sources.tables import read_table

BASE_KINDS = ["email", "ip", "card", "phone"]
TOXIC_FROM = 0.7
ALL_KINDS = [*BASE_KINDS, "iban", "secret"]
SHARDS = [f"shard-{n:03d}" for n in range(256)]


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word counts, repetition and perplexity of every document, and whether it stays in the corpus."""
    judged = quality.apply_quality_rules(read_table(spark, root, "documents", spread=True), ["doc_id"])
    return judged.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "log_perplexity")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data, with counts of the four basic kinds."""
    docs = read_table(spark, root, "documents", spread=True).select("doc_id", "text")
    found = F.col("found")
    return (personal_data.find_personal_data(docs)
            .select(F.col("doc.doc_id").alias("doc_id"),
                    *[F.size(found[kind]).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
                    personal_data.span_list(found, BASE_KINDS).alias("base"),
                    personal_data.span_list(found, ALL_KINDS).alias("spans"))
            .select("doc_id", *[f"n_{kind}" for kind in BASE_KINDS], F.sha2("base", 256).alias("base_sha256"), "spans"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write the pages as web archives, read them back, and report each capture."""
    path = new_state_dir(spark, "archives")
    web_archive.write_archives(read_table(spark, root, "pages", spread=True), path)
    return web_archive.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third of the labelled ones are held out from fitting."""
    docs = read_table(spark, root, "documents", spread=True).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = toxicity.fit(docs, read_table(spark, root, "labels").select("doc_id", "toxic").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(docs, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def exact_copies_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have the same text, and which one of each group stays."""
    return exact_copies.find_exact_copies(read_table(spark, root, "documents", spread=True))


def near_copies_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of each document and the group of near duplicates it belongs to."""
    return near_copies.find_near_copies(read_table(spark, root, "documents", spread=True))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document go into a mix that weighs the sources."""
    return mixing.measure_mix(read_table(spark, root, "documents", spread=True))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where the tokens of each document lie in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(read_table(spark, root, "documents", spread=True))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document among 256, stable when shards are added or removed."""
    docs = read_table(spark, root, "documents")
    return placement.place_documents(docs, SHARDS).select("doc.doc_id", "slot", "shard")


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with digests of the output and of what it restores to."""
    made = fill_in_middle.to_fill_in_middle(read_table(spark, root, "documents", spread=True))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restored_text(), 256).alias("restored_sha256"))
