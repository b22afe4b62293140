"""Five-stage pipeline from raw documents to packed training sequences. Each stage's output is saved.

Each stage takes the Spark session, the previous stage's output and the data directory. Both quality
models are trained on the labelled documents in that directory rather than on their stage's input,
which would have few negative examples left.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeworks.llm.jaccard_join import drop_near_duplicates
from gradeworks.llm.packing import pack_pieces
from gradeworks.llm.quality_classifier import fit_quality_classifier, score_quality
from gradeworks.llm.quality_rules import apply_quality_rules, fit_quality_rules
from gradeworks.llm.queries import (
    SEQUENCE_TOKENS,
    build_document_pieces,
    load_quality_training_data,
)
from gradeworks.llm.suffix_dedup import remove_duplicate_substrings
from gradeworks.sources.parquet import load_table, write_parquet
from gradeworks.storage import join, new_work_folder


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the fixed rules and the tree ensemble. Null, empty and very short texts are dropped."""
    forest = fit_quality_rules(*load_quality_training_data(spark, sf_dir))
    return (
        apply_quality_rules(_with_row_struct(docs), forest)
        .filter("kept")
        .select("row.*")
    )


def keep_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the line-level quality classifier. Null and blank texts are dropped."""
    model = fit_quality_classifier(*load_quality_training_data(spark, sf_dir))
    return (
        score_quality(_with_row_struct(docs), model)
        .filter("predicted = 1")
        .select("row.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates.

    Uses a Jaccard similarity threshold of 0.8 on five-word shingles. Texts with no words are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes, keeping the first occurrence. Null text becomes empty."""
    text = F.col("kept_text")
    updated_row = (
        F.col("row")
        .withField("text", text)
        .withField("n_chars", F.length(text).cast("long"))
    )
    return (
        remove_duplicate_substrings(_with_row_struct(docs), min_bytes=100)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and its position in a packed sequence.

    Empty text yields only the end-of-document token.
    """
    return pack_pieces(build_document_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_by_rules),
    ("quality_classifier", keep_by_classifier),
    ("jaccard_join", keep_one_per_group),
    ("suffix_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result under ``output`` (default: the shared work directory)."""
    output = output or new_work_folder(spark, "corpus")
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), join(output, name))
    return docs


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select the operator inputs plus the full row as a struct, so outputs cannot overwrite same-named columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
