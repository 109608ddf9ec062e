"""Test rule-based metrics against plain Python, and the isolation forest on held-out labels."""

import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from civicflow.llm.corpus import read_corpus
from civicflow.llm.isolation_forest import IsolationForest
from civicflow.llm.quality import drop_low_quality, score_quality
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def labels(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def compute_expected_metrics(text: str | None) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_for_random_and_edge_case_texts(spark: SparkSession):
    rng = random.Random(7)
    fragments = [
        "a",
        "B",
        "😀",
        "#",
        "<",
        "x" * 31,
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
    ]
    rows = [
        (n, "".join(rng.choices([*fragments, "\0", "\x1c"], k=n * 2)))
        for n in range(300)
    ]
    distinct_words = " ".join(f"w{n}" for n in range(30))
    rows += [
        (400, distinct_words + " x" * 30),
        (401, distinct_words + " x" * 31),
        *make_edge_case_rows(),
    ]
    scored_df = score_quality(
        with_conflicting_columns(documents(spark, rows)), labels(spark, [])
    )
    actual = Counter(map(tuple, scored_df.select("doc_id", *METRIC_COLUMNS).collect()))
    assert actual == Counter(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )
    assert scored_df.filter("base_failed AND kept").isEmpty()


def test_anomaly_score_increases_with_distance_from_training_data():
    points = np.random.default_rng(0).normal(size=(2000, 3)) * [1, 1, 0]
    forest = IsolationForest.grow(points, trees=50, sample_size=256, seed=0)
    center_score, boundary_score, outlier_score, off_plane_score = forest.scores(
        np.array([[0, 0, 0], [2.5, 0, 0], [30, 0, 0], [0, 0, 30]])
    )
    assert (
        center_score < 0.5 < boundary_score < 0.8 < min(outlier_score, off_plane_score)
    )


def test_labels_determine_which_anomalies_are_rejected(spark: SparkSession):
    texts = [generate_text(n) for n in range(150)]
    texts += [generate_text(n).replace(", ", " & ") + " &" for n in range(150, 160)]
    texts += [generate_text(n).replace(" ", "### ") for n in range(160, 170)]
    docs_df = documents(spark, enumerate(texts))

    def get_rejected_ids(first_bad_id: int) -> set[int]:
        label_rows = [(n, int(n < first_bad_id)) for n in range(170)] + [
            (0, None),
            (1, 0),
            (None, 0),
        ]
        scored_df = score_quality(docs_df, labels(spark, label_rows))
        return {row.doc_id for row in scored_df.collect() if not row.kept}

    assert get_rejected_ids(first_bad_id=160) == set(range(160, 170))
    assert len(get_rejected_ids(first_bad_id=150) ^ set(range(150, 170))) <= 2


def test_held_out_accuracy_on_sample_data(spark: SparkSession, sample_data: Path):
    data_dir = str(sample_data / "sf0.01")
    docs_df, labels_df = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = score_quality(docs_df, labels_df.filter("doc_id % 2 = 0")).filter(
        "NOT base_failed"
    )
    held_out = scored_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").collect()
    assert np.mean([row.kept == row.quality for row in held_out]) >= 0.99


def test_drop_low_quality_filters_rows_and_preserves_columns(spark: SparkSession):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    filtered_df = drop_low_quality(docs_df, labels(spark, []))
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {
        1004: 1,
        1005: 2,
        1006: 2,
        None: 1,
    }
    assert drop_low_quality(documents(spark, []), labels(spark, [])).collect() == []
    assert (
        drop_low_quality(
            documents(spark, [(1, generate_text(1))]), labels(spark, [])
        ).count()
        == 1
    )
