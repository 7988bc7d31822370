"""The corpus operators applied to whole landed tables: ``query(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import (
    exact, html_text, licenses, mixture, neighbours, packing, phrases, quality, repeats, shards, simhash, token_files,
)
from panelcast.llm.store import new_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its equal texts stays in the corpus."""
    return exact.exact_duplicates(_table(spark, folder, "documents"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to ORC files and list where each document's ids lie in them."""
    path = new_folder(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), path, _tokenizer("byte_bpe_50k.json"), end_id=0)
    return token_files.token_index(token_files.read_token_files(spark, path))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose fingerprints over three-word shingles differ in two bits at most."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")).select(
        "doc_id", "fingerprint", "component_id")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from each document so that the sources stand in their target proportions."""
    mix = mixture.mixture(_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document's token ids into sequences of 2048."""
    pieces = packing.packed_pieces(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), 2048, end_id=1)
    return pieces.select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("length"),
        F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to 24 shuffled shards and list where each one went."""
    n, seed = 24, 11
    files = shards.sharded(_table(spark, folder, "documents"), n, seed)
    return files.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"),
        "shard", "slot", shards.shard_of(F.col("doc_id"), n + 1, seed).alias("grown_shard"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base rules and the perplexity verdict for every document."""
    return quality.quality(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "log_perplexity", "lowest", "highest")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Which licence each document is, and the licence notices among its lines."""
    return licenses.license_scan(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.page_texts(_table(spark, folder, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return repeats.remove_repeats(_table(spark, folder, "documents"), 400).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20).select("query_id", "rank", "vec_id", "score")


def ranked_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language."""
    return phrases.collocations(_table(spark, folder, "documents"), min_count=100, max_words=5, most=2000)
