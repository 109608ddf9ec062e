"""End-to-end pipeline tests on a corpus with a case for each stage, and on edge-case tables."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, length

import corpus_pipeline
from civicflow.llm.corpus import read_corpus, checkpoint_to_storage
from civicflow.llm.piece_model import load_piece_model
from civicflow.llm.pieces import decode_pieces
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(7000, 30)


def write_corpus_dir(
    spark: SparkSession, data_dir: Path, rows: list[tuple], labels: list[tuple]
) -> str:
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    tables = {
        "documents": with_conflicting_columns(docs_df),
        "labels": table(spark, labels, doc_id=pa.int64(), quality=pa.int32()),
        "benchmark": table(
            spark, [(1, BENCHMARK_ITEM)], item_id=pa.int64(), text=pa.string()
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_pipeline_applies_every_stage(spark: SparkSession, tmp_path: Path):
    clean_docs = {n: generate_text(n) for n in range(80)}
    dirty_docs = {
        100: generate_text(100).replace(" ", " | "),
        101: generate_text(101).replace(" ", " | "),
        102: "too short",
        103: clean_docs[3],
        104: replace_random_words(clean_docs[4], 1, seed=0),
        105: f"{generate_text(105)} {BENCHMARK_ITEM}",
        # The password is a dummy value for this test.
        106: f"{generate_text(106)} password: correct-horse-9",
    }
    labels = [(n, int(n < 100)) for n in [*clean_docs, 100]]
    data_dir = write_corpus_dir(
        spark, tmp_path, list((clean_docs | dirty_docs).items()), labels
    )
    encoded_df = corpus_pipeline.run(spark, data_dir)
    decoded_rows = encoded_df.select(
        "doc_id", decode_pieces(col("ids"), load_piece_model())
    ).collect()
    assert dict(decoded_rows) == clean_docs | {
        106: f"{generate_text(106)} password: [SECRET]"
    }


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_stages_preserve_input_schema(spark: SparkSession, tmp_path: Path, rows: list):
    data_dir = write_corpus_dir(spark, tmp_path, rows, [])
    docs_df = input_df = read_corpus(spark, data_dir, "documents")
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = checkpoint_to_storage(stage(spark, docs_df, data_dir))
    expected = {1004: 1, 1005: 1, 1006: 2, None: 1} if rows else {}
    assert Counter(row.doc_id for row in docs_df.collect()) == expected
