"""Runnable corpus jobs: each takes a SparkSession and the folder holding the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecadence.llm import (
    byte_bpe,
    embedding_links,
    lexical_search,
    mixing,
    pseudonyms,
    quality_rules,
    secret_scan,
    simhash,
    slots,
    token_store,
    warc,
    whitening,
)
from carecadence.llm.common import shared_folder, tokenizer_dir

SHARDS = 40
END_ID = 2
#: Keys the pseudonyms unless CARECADENCE_PSEUDONYM_KEY is set; a real corpus needs a secret one.
EXAMPLE_KEY = "example key, not secret"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document, the rules it breaks and whether it is kept."""
    return quality_rules.judge(table(spark, tables_dir, "documents")).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "broken_rules", "stop_word_ratio", "shouted_line_ratio")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 40, near equal in bytes, and its place in the shard."""
    records = slots.records_of(table(spark, tables_dir, "documents"))
    folder, first = shared_folder(spark, "slot-map"), slots.even_map(SHARDS)
    slots.store_map(spark, folder, 1, first)
    slots.store_map(spark, folder, 2, slots.rebalance(first, slots.slot_loads(records), SHARDS))
    return slots.place(records, slots.load_map(spark, folder, 2)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures of all pages, read back from the WARC archives that hold them."""
    return warc.archive_pages(table(spark, tables_dir, "pages"), shared_folder(spark, "warc")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of possible secrets per document, how many may be live, and who else has them."""
    found = secret_scan.classify(table(spark, tables_dir, "documents"), "text",
                                 F.struct("source", "lang"), F.col("source"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "document.doc_id", *[count(k) for k in secret_scan.BASE_KINDS],
        F.sha2(secret_scan.span_list(F.col("spans"), secret_scan.BASE_KINDS), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("spans")).alias("spans"),
        secret_scan.count_live(F.col("values")).cast("long").alias("n_live"),
        secret_scan.count_list(F.col("values")).alias("repositories_owners"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(table(spark, tables_dir, "documents"), distance=3, shingle=3)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def pseudonymise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal values replaced by pseudonyms of the same form."""
    key = os.environ.get("CARECADENCE_PSEUDONYM_KEY", EXAMPLE_KEY)
    return pseudonyms.pseudonymise(table(spark, tables_dir, "documents"), key)


def token_digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Number and digest of each text's token ids, and the digest of what they decode to."""
    ranks = byte_bpe.read_ranks(spark, f"{tokenizer_dir()}/byte_bpe_multi_50k.tiktoken")
    both = docs.select("doc_id", byte_bpe.round_trip(F.col("text"), ranks, spark).alias("both")).select("doc_id", "both.*")
    return both.select("doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document as digests, with the round trip back to text."""
    return token_digests(spark, table(spark, tables_dir, "documents"))


def store_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the token files just written."""
    folder = shared_folder(spark, "tokens")
    with open(f"{tokenizer_dir()}/byte_bpe_50k.json", encoding="utf-8") as file:
        vocabulary = file.read()
    files = token_store.write_tokens(table(spark, tables_dir, "documents"), folder, vocabulary, END_ID)
    return token_store.read_tokens(files, folder).select(
        "doc_id", "start", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with small sources repeated more and large ones less, globally shuffled."""
    return mixed(table(spark, tables_dir, "documents"))


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` resampled so that a source's share follows the square root of its size."""
    size = F.octet_length("text")
    targets = mixing.tempered_targets(docs, "source", size, power=0.5)
    return mixing.repeat_documents(docs, mixing.repetition_rates(docs, targets, "source", size), "source", ["doc_id"])


def rank_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to find leaked test passages."""
    return lexical_search.rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, near-duplicate group and whether it is kept, for every embedding."""
    return embedding_links.link_embeddings(table(spark, tables_dir, "embeddings"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four leading whitened coordinates of every embedding."""
    found = whitening.whiten(table(spark, tables_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
