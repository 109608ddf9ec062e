"""Convert raw documents to token ids: filter, deduplicate, decontaminate, mask and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the ``labels``
and ``benchmark`` tables. Every stage except the last preserves its input columns. Empty input
produces empty output, and null text is treated as an empty string.
"""

from pyspark.sql import DataFrame, SparkSession

from civicflow.llm.corpus import read_corpus, checkpoint_to_storage
from civicflow.llm.decontamination import drop_contaminated
from civicflow.llm.near_duplicates import drop_near_duplicates
from civicflow.llm.piece_model import load_piece_model
from civicflow.llm.pieces import encode_pieces
from civicflow.llm.quality import drop_low_quality
from civicflow.llm.secret_scan import mask_secrets


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the rules or isolation forest, including those with no words."""
    return drop_low_quality(docs, read_corpus(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, from each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop only the documents that quote or paraphrase a benchmark item."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` for the affected rows. No rows are dropped."""
    return mask_secrets(docs, length_column="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's best piece ids, verified by decoding, and its next-best segmentations."""
    return encode_pieces(docs, load_piece_model())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", hide_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, checkpointing each stage's output to Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs
