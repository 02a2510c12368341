"""Corpus preprocessing pipeline: quality filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables. Every stage except the last preserves the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.chunks import PieceModel
from shelfwatch.llm.decontamination import drop_contaminated
from shelfwatch.llm.frames import pack_row
from shelfwatch.llm.jaccard_join import drop_near_duplicates
from shelfwatch.llm.quality import drop_low_quality, fit_quality_model
from shelfwatch.llm.queries import read_corpus_table
from shelfwatch.llm.sentence_pieces import encode
from shelfwatch.llm.substring_dedup import remove_repeated_spans
from shelfwatch.session import releasing_shuffles
from shelfwatch.sources.scratch import WorkingTable


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality rows using a classifier trained on the labelled documents in ``sf_dir``.

    All rows are kept if there are no labels. Null text is treated as empty, and duplicate rows get the same prediction.
    """
    examples, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_low_quality(docs, fit_quality_model(examples, labels))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group. Rows without words are kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that occur in an earlier document, and drop documents that lose all their words as a result.

    ``n_chars`` is recomputed for shortened texts. All other rows are unchanged, including null and empty texts.
    """
    cleaned_df = remove_repeated_spans(
        docs.select("doc_id", "text", pack_row().dropFields("text").alias("rest"))
    )
    is_modified = F.col("n_removed") > 0
    columns = {name: F.col("rest")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        new_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_modified, new_length).otherwise(
            columns["n_chars"]
        )
    remaining_df = cleaned_df.filter(
        ~is_modified | (F.col("n_removed") < F.col("n_words"))
    )
    return remaining_df.select(
        *(column.alias(name) for name, column in columns.items())
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Rows with null text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``(doc_id, ids, n_tokens)``. Null or empty text yields only the BOS and EOS ids."""
    return encode(docs, PieceModel.load()).withColumn(
        "n_tokens", F.size("ids").cast("bigint")
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    working_table = WorkingTable()
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            docs = working_table.replace(stage(spark, docs, sf_dir))
    return docs
