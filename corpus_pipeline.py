"""From raw documents to training sequences: filter, remove exact and near copies, mix sources, pack.

Every stage tells rows apart by where they are stored, so null and repeated ids do no harm. An empty
table passes through as an empty table, and all but the last stage keep the columns they are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.common import identified, without_rows, written
from tidings.llm.exact_copies import group_copies, with_content_digest
from tidings.llm.mixing import mix_documents
from tidings.llm.near_copies import fingerprint_column, group_near_copies
from tidings.llm.packing import pack_documents
from tidings.llm.quality import apply_quality_rules
from tidings.session import new_state_dir
from tidings.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the word limits and the perplexity band of their language.

    Null, empty and very short texts go; equal texts of one language stay or go together. A null or odd
    language is judged with the others of its kind.
    """
    rows = identified(docs, "quality")
    judged = apply_quality_rules(rows.select("row", "doc.text", "doc.lang"), ["row"])
    return without_rows(rows, judged.where(~F.col("kept")).select("doc.row"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group with the same text, the one with the smallest id.

    Texts that differ in white space only are the same; null counts as empty. Null ids come last, and of
    equal ids the row stored first stays.
    """
    rows = identified(docs, "exact")
    digests = written(with_content_digest(rows.select("row", "doc.doc_id", "doc.text"))
                      .select("doc.row", "doc.doc_id", "digest").where("digest IS NOT NULL")
                      .withColumn("key", F.col("digest")), "digests")
    return without_rows(rows, group_copies(digests, "doc_id").where("first.row <> row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Texts without words are near each other. Ties are broken as for exact copies.
    """
    rows = identified(docs, "near")
    prints = written(rows.select("row", "doc.doc_id", "doc.text")
                     .select("row", "doc_id", fingerprint_column("text").alias("fingerprint")), "simhash")
    return without_rows(rows, group_near_copies(prints).where("first.row <> row"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as often as the weights of their sources ask for.

    A document may come twice, or in part, with its id. Null is a source of its own; texts without words go.
    """
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of equal length, one row per piece of a document.

    Null and empty texts take one token, the end mark. Rows that share an id stay apart by their places.
    """
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each stage is written and read again."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = new_state_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
