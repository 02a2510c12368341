"""Named queries ``(spark, data_dir) -> DataFrame`` that run each corpus operator over a full table."""

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import sentence_pieces
from shelfwatch.llm.arrays import flat, list_offsets
from shelfwatch.llm.chunks import PieceModel
from shelfwatch.llm.decontamination import find_contamination
from shelfwatch.llm.embedding_dedup import find_near_duplicate_vectors
from shelfwatch.llm.frames import null_to_empty
from shelfwatch.llm.jaccard_join import jaccard_join
from shelfwatch.llm.language_id import fit_language_model, identify_languages
from shelfwatch.llm.quality import fit_quality_model, score_quality
from shelfwatch.llm.substring_dedup import remove_repeated_spans
from shelfwatch.llm.tasks import make_batch_udf
from shelfwatch.llm.training_order import read_training_shards, write_training_shards
from shelfwatch.llm.url_filter import ALLOW, BLOCK, filter_urls, create_rule_table
from shelfwatch.llm.warc import read_warc, write_warc
from shelfwatch.llm.words import WHITESPACE_CLASS
from shelfwatch.sources.scratch import new_scratch_folder
from shelfwatch.sources.tables import table_path

URL_RULES = [
    (BLOCK, "net/"),
    (ALLOW, "example.net/en/"),
    (BLOCK, "example.com/de/"),
    (ALLOW, "org/fr/"),
]


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language and language spans of every document, holding out a quarter of them from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "spans"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and component at a cosine similarity threshold of 0.95."""
    clustered = find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by matching rules against its URL and aliases."""
    verdicts = filter_urls(
        read_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "alias_rule")


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled token shards, then read them back and return one row per sequence."""
    path = new_scratch_folder(spark, "training-shards").path
    write_training_shards(
        read_corpus_table(spark, data_dir, "documents"), PieceModel.load(), path
    )
    sequences = read_training_shards(spark, path)
    return sequences.select(
        "slot", "shard", "sequence", F.sha2("tokens", 256).alias("tokens_sha256")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans that occur in an earlier document, and return word counts and a hash of the remaining text."""
    cleaned = remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(null_to_empty("text"), f"[{WHITESPACE_CLASS}]+", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the overlapping word count and the matched benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table_name)
        for table_name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, then read them back and return one row per record."""
    path = new_scratch_folder(spark, "warc").path
    write_warc(read_corpus_table(spark, data_dir, "pages"), path)
    records = read_warc(spark, path, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at a Jaccard threshold of 0.75 over five-word shingles."""
    clustered = jaccard_join(read_corpus_table(spark, data_dir, "documents"))
    return clustered.select("doc_id", "n_shingles", "component_id", "n_links")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with SentencePiece, and return hashes of the token ids and decoded text."""
    model = PieceModel.load()
    encoded = sentence_pieces.encode(
        read_corpus_table(spark, data_dir, "documents"), model
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        make_batch_udf(spark, _hash_token_ids, "string")("ids").alias("ids_sha256"),
        F.sha2(sentence_pieces.decode_token_ids(spark, "ids", model), 256).alias(
            "decoded_sha256"
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out a third of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, table_name)
        for table_name in ("documents", "labels")
    )
    held_out = _in_fold(1, of=3)
    model = fit_quality_model(docs, labels.filter(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _hash_token_ids(ids: pa.Array) -> pa.Array:
    values = flat(ids).astype("<u4")
    return pa.array(
        [
            hashlib.sha256(values[start:end]).hexdigest()
            for start, end in pairwise(list_offsets(ids))
        ]
    )
