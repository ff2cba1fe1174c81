"""From raw documents to training sequences: the stages of the corpus pipeline.

Each stage takes the documents that its predecessor kept and returns those it
keeps, as they are or shortened; the last one returns packed sequences. ``run``
writes every stage's result to the shared folder and hands it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm import decontamination, document_quality, line_dedup, packing, simhash_dedup
from gridiron.llm.storage import store
from gridiron.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; those without words are among them."""
    return document_quality.accepted_documents(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that an earlier line repeats, and documents of which nothing is left.

    Documents without an id or text stay as they are. Rows that repeat an id count as one document.
    """
    others = F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in ("doc_id", "text")]).alias("others")
    out = line_dedup.without_repeated_lines(docs.select("doc_id", "text", others))
    out = out.where("n_removed = 0 or trim(BOTH ' \\t\\n\\r' FROM text) != ''")
    shortened = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("others.n_chars")) if "n_chars" in docs.columns else None
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": shortened}
    return out.select(*[own.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group.

    Of rows that agree in id and text one stays. An id with several texts stays
    if any of them does. Rows without an id are only compared with each other's texts.
    """
    groups = simhash_dedup.near_duplicates(docs)
    copies = groups.groupBy("doc_id").agg(F.min(F.col("doc_id") != F.col("component_id")).alias("copy")).where("copy")
    kept = docs.join(copies.select("doc_id"), "doc_id", "left_anti")
    return kept.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages; those without words or an id stay."""
    report = decontamination.benchmark_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(report.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences; repeated rows are packed each."""
    return packing.packed_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("simhash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
