"""Queries that run each operator on a full input table and return one summary row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from civicflow.llm.corpus import read_corpus, select_texts
from civicflow.llm.decontamination import flag_contamination
from civicflow.llm.main_text import extract_main_text
from civicflow.llm.near_duplicates import find_near_duplicate_classes
from civicflow.llm.piece_model import load_piece_model
from civicflow.llm.pieces import encode_pieces
from civicflow.llm.quality import score_quality
from civicflow.llm.repeats import remove_repeats
from civicflow.llm.secret_scan import SIGNATURES, scan_secrets
from civicflow.llm.sharding import Ring, assign_shards
from civicflow.llm.toxicity import score_toxicity

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
FOLDS = 5


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signature match counts, a digest of those matches, and all spans."""
    kinds = [signature.kind for signature in SIGNATURES]

    def filter_findings(*selected_kinds: str) -> Column:
        return F.filter("findings", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return scan_secrets(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_findings(*kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot. Shards differ by at most one row."""
    doc_stats = select_texts(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        (octet_length("text").cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
    )
    return assign_shards(doc_stats, Ring(SHARDS)).select(
        *doc_stats.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and evidence."""
    docs, benchmark = (
        read_corpus(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top four segmentations and whether the best one round-trips."""
    return encode_pieces(read_corpus(spark, data_dir, "documents"), load_piece_model())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs, labels = (
        read_corpus(spark, data_dir, table) for table in ("documents", "labels")
    )
    return score_quality(docs, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "anomaly_score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a fifth of the IDs."""
    docs, labels = (
        read_corpus(spark, data_dir, table) for table in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    return score_toxicity(docs, labels.filter(~held_out)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 400+ bytes and return each document's removal counts and output digest."""
    return remove_repeats(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and whether it is the representative to keep."""
    classes = find_near_duplicate_classes(read_corpus(spark, data_dir, "documents"))
    return classes.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))
