"""The corpus operators over the whole tables of a data folder, with production settings.

Each function takes (spark, data_dir); tokenizer files come from the folder in TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facility_analytics.llm import digest, lines, merges, packing, personal, pieces, quality, simhash, toxicity, urls, whitening

#: Shingle length and greatest bit distance of near-duplicates.
SHINGLE_WORDS, MAX_BITS = 4, 4
WINDOW = 2048
TOXIC_FROM = 0.7
URL_RULES = (
    (urls.BLOCK, "net", "/"),
    (urls.ALLOW, "example.net", "/en/"),
    (urls.BLOCK, "example.com", "/de/"),
    (urls.ALLOW, "org", "/fr/"),
)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_documents(spark, data_dir), SHINGLE_WORDS, MAX_BITS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule and verdict for the URL of every page."""
    return urls.judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), URL_RULES)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    found = personal.find_personal_data(_documents(spark, data_dir).select("doc_id", "text"))
    return found.select("doc_id", *(f"found.n_{kind}" for kind in personal.KINDS), "found.base_sha256", "found.spans")


def edited_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarity digests of every document and of an edited copy."""
    return digest.compare_edited(_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the packed training sequences, with a checksum of each piece's ids."""
    packed = packing.pack(_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), WINDOW)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of every document's SentencePiece ids, and whether they decode to its text."""
    file = tokenizer_file("piece_bpe_32k.model")
    rows = pieces.decode_pieces(pieces.encode_pieces(_documents(spark, data_dir).select("doc_id", "text"), file), file)
    text = F.replace(F.coalesce("text", F.lit("")), F.lit(pieces.BLANK), F.lit(" "))
    return rows.select(
        "doc_id",
        (F.octet_length("piece_ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("piece_ids").alias("ids_crc32"),
        (F.col("decoded") == text).alias("round_trip"),
    )


def merge_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's byte-level token ids, and the digest of what they decode to."""
    file = tokenizer_file("byte_bpe_50k.json")
    rows = merges.decode_texts(merges.encode_texts(_documents(spark, data_dir).select("doc_id", "text"), file), file)
    return rows.select(
        "doc_id",
        F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality facts and verdict for every document."""
    return quality.judge(_documents(spark, data_dir))


def held_out(doc_id: str = "doc_id"):
    """Whether a labelled document is kept from training."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(3)) == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that are not held out."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = toxicity.score(docs, toxicity.learn(docs, labels.where(~held_out())))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def lines_without_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier one has, and how many characters went."""
    docs = _documents(spark, data_dir)
    size = F.coalesce(F.char_length("text"), F.lit(0)).alias("before")
    rest = lines.drop_shared_lines(docs.select("doc_id", "text", size))
    return rest.select("doc_id", "text", (F.col("before") - F.coalesce(F.char_length("text"), F.lit(0))).alias("removed_chars"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on its table's first eight components, scaled to a variance of 1."""
    return whitening.per_component(whitening.whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet")))
