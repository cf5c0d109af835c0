"""Corpus queries of (spark, source_dir): each applies one operator to its whole table.

``source_dir`` holds ``documents``, ``pages`` and ``benchmark`` as Parquet.
Where an operator returns texts, spans or files, its query derives short
digests from them, so that two runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workpulse.llm import (collocations, decontamination, language_id, link_trust, mixing, near_duplicates,
                           personal_data, repeated_passages, sharding, token_files, word_graph)
from workpulse.llm.storage import fresh_path


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus, at most two passes per source, takes of each document."""
    return mixing.mix_amounts(table(spark, source_dir, "documents"), weights=(5, 2, 1), words=1.5, max_epochs=2.0)


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document: 3-word shingles, links at two bits or fewer."""
    found = near_duplicates.near_duplicates(table(spark, source_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def token_file_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token ids, read the files back, and give each document's place, length and checksum."""
    path = fresh_path(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(table(spark, source_dir, "documents"), path, tokenizer, end_id=1)
    ids = F.col("ids")
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.crc32(ids).alias("ids_crc32"))


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents, by a hash of their id, is never learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = table(spark, source_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    found = language_id.predictor(docs.where(~F.col("held_out")).select("text", "lang"))
    return docs.select("doc_id", "held_out", found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def benchmark_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items, and a digest of these items."""
    found = decontamination.contamination(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page's url: by rule, else by what links between hosts say about its host."""
    return link_trust.judge(table(spark, source_dir, "pages"), URL_RULES)


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in each document: counts and a digest of the exact finds, and all spans."""
    found = personal_data.find_personal_data(table(spark, source_dir, "documents"))
    count = lambda kind: F.size(F.filter("exact", lambda s: s.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS),
                        F.sha2(F.array_join("exact", ","), 256).alias("base_sha256"),
                        F.array_join(F.concat("exact", "added"), ",").alias("spans"))


def even_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of each document in 16 shards of nearly equal bytes."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return sharding.shard(docs, shards=16).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                                  F.lit(None).cast("int").alias("grown_shard"))


def text_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte passages that occur elsewhere, as counts and a digest."""
    found = repeated_passages.remove_repeats(table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most, among those that occur 100 times."""
    return collocations.collocations(table(spark, source_dir, "documents"), min_count=100, top=2000)


def text_without_repeated_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without the 20-word passages that start earlier, as counts and a digest."""
    found = word_graph.remove_repeated_windows(table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
