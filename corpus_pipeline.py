"""Turn raw documents into packed training sequences: filter, deduplicate, mask and pack.

Each stage is a function of (spark, docs, data_dir). All but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facility_analytics.llm import lines, packing, personal, queries, simhash, toxicity
from facility_analytics.sources.store import new_store_root


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity grammar, taught by the labelled ones, does not reject."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~queries.held_out())
    scored = toxicity.score(docs.withColumnRenamed("toxicity", "own_toxicity"), toxicity.learn(docs, labels))
    kept = scored.where(scored["toxicity"] < queries.TOXIC_FROM).drop("toxicity")
    return kept.withColumnRenamed("own_toxicity", "toxicity")


def drop_copied_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has."""
    return lines.drop_shared_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_each(docs, queries.SHINGLE_WORDS, queries.MAX_BITS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return personal.mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and place in the training sequences."""
    return packing.pack(docs, queries.tokenizer_file("word_bpe_49k.json"), queries.WINDOW)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_copied_lines),
    ("near dedup", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is written before the next stage."""
    folder = new_store_root(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
