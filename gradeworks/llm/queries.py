"""Predefined corpus queries. Each takes a session and a directory of Parquet tables and runs one operator on all rows."""

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeworks.errors import MissingInputError
from gradeworks.llm.bpe import encode_documents
from gradeworks.llm.frames import is_held_out
from gradeworks.llm.html_extraction import extract_main_text
from gradeworks.llm.jaccard_join import find_near_duplicate_groups
from gradeworks.llm.language import fit_language_filters, identify_languages
from gradeworks.llm.neighbours import find_nearest_neighbours
from gradeworks.llm.packing import split_documents, pack_pieces
from gradeworks.llm.quality_classifier import fit_quality_classifier, score_quality
from gradeworks.llm.quality_rules import COUNTS, apply_quality_rules, fit_quality_rules
from gradeworks.llm.suffix_dedup import remove_duplicate_substrings
from gradeworks.llm.warc import archive_pages, audit_pages
from gradeworks.sources.parquet import load_table
from gradeworks.storage import new_work_folder

SEQUENCE_TOKENS = 4096
END_ID = 2


def get_word_vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the BPE vocabulary with end-of-word markers, in ``tokenizer_dir`` or else ``TOKENIZER_DIR``."""
    if not (vocab_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise MissingInputError(
            "Set TOKENIZER_DIR to the folder that holds word_bpe_49k.json."
        )
    return os.path.join(vocab_dir, "word_bpe_49k.json")


def load_quality_training_data(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load all documents and the quality labels of the training split."""
    labels = load_table(spark, data_dir, "labels").filter(~is_held_out())
    return load_table(spark, data_dir, "documents"), labels.select(
        "doc_id", F.col("quality").alias("label")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using filters fitted on the training split."""
    docs = load_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_filters(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label from the line classifier."""
    docs, labels = load_quality_training_data(spark, data_dir)
    scored = score_quality(docs, fit_quality_classifier(docs, labels))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, fixed-rule result, tree score and overall pass/fail flag."""
    docs, labels = load_quality_training_data(spark, data_dir)
    scored = apply_quality_rules(docs, fit_quality_rules(docs, labels))
    return scored.select("doc_id", *COUNTS, "base_failed", "kept", "tree_score")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents whose three-word shingles have Jaccard similarity of at least 0.9."""
    return find_near_duplicate_groups(
        load_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes and return per-document counts and a digest of the remaining bytes."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_duplicate_substrings(
        load_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def hilbert_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding self-matches."""
    vectors = load_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back each page's record and payload metadata."""
    archive_dir = new_work_folder(spark, "warc")
    archive_pages(
        load_table(spark, data_dir, "pages"),
        archive_dir,
        f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )
    return audit_pages(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text."""
    extracted = extract_main_text(load_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = encode_documents(
        load_table(spark, data_dir, "documents"),
        get_word_vocabulary_path(tokenizer_dir),
        decode=True,
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def build_document_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into pieces of at most 4096 tokens, each with its ``ids`` and their checksum."""
    pieces = split_documents(
        docs, get_word_vocabulary_path(tokenizer_dir), SEQUENCE_TOKENS, END_ID
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 4096-token sequences and return each piece's position."""
    pieces = build_document_pieces(
        load_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)
