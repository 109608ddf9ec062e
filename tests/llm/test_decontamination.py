"""Test contamination detection against brute force, and its numerical helpers against NumPy."""

import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

from civicflow.llm.decontamination import (
    LeakSearchConfig,
    lcs_length,
    drop_contaminated,
    flag_contamination,
)
from civicflow.llm.latent import SparseRows, right_singular_vectors, sum_arrays
from civicflow.llm.queries import benchmark_leaks
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)


def benchmark(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, item_id=pa.int64(), text=pa.string(), answer=pa.string())


def tokenize_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def collect_flagged_pairs(flags_df: DataFrame) -> set[tuple[int, int]]:
    return {
        (row.doc_id, item_id) for row in flags_df.collect() for item_id in row.item_ids
    }


def brute_force_contaminated_pairs(
    texts: dict[int, str], items: dict[int, str]
) -> set[tuple[int, int]]:
    """Return (doc_id, item_id) pairs where a document window has 70% of the item's words in order."""
    pairs = set()
    words_by_item = {item_id: tokenize_words(item) for item_id, item in items.items()}
    for doc_id, words in (
        (doc_id, tokenize_words(text)) for doc_id, text in texts.items()
    ):
        doc_vocab = set(words)
        for item_id, item_words in words_by_item.items():
            min_matches = 0.7 * len(item_words)
            windows = (
                words[start : start + 2 * len(item_words)]
                for start in range(len(words))
            )
            if sum(word in doc_vocab for word in item_words) >= min_matches and any(
                lcs_length(item_words, window) >= min_matches for window in windows
            ):
                pairs.add((doc_id, item_id))
    return pairs


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(0, 4), max_size=80)
)
def test_lcs_length_matches_dynamic_programming(left: list[int], right: list[int]):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for i, right_word in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_word == right_word
                else max(prev_row[i + 1], row[-1])
            )
    assert lcs_length(left, right) == row[-1]


def test_randomized_svd_finds_top_singular_vectors():
    rng = np.random.default_rng(0)
    dense = (
        rng.normal(size=(500, 60))
        * (rng.random((500, 60)) < 0.2)
        * 0.8 ** np.arange(60)
    )
    sparse = SparseRows(
        *dense.nonzero(), dense[dense.nonzero()].astype(np.float32), len(dense)
    )
    vectors = right_singular_vectors(
        sparse.gram_times, 60, rank=5, power_iterations=1, seed=0
    )
    assert np.abs(np.linalg.svd(dense).Vh[:5] @ vectors) == pytest.approx(
        np.eye(5), abs=1e-3
    )


@pytest.mark.parametrize("rows", [0, 50])
def test_sums_large_arrays_across_partitions(spark: SparkSession, rows: int):
    base_array = np.arange(300 * 170).reshape(300, 170)
    total = sum_arrays(
        spark.range(rows, numPartitions=20),
        base_array.shape,
        np.int64,
        lambda batches: (
            n * base_array for batch in batches for n in batch["id"].to_pylist()
        ),
    )
    assert np.array_equal(total, sum(range(rows)) * base_array)


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(block_bytes=50_000, max_terms=4096)],
    ids=["one block", "blocks and shared columns"],
)
def test_recall_with_more_items_than_dimensions(
    spark: SparkSession, search: LeakSearchConfig
):
    rng = random.Random(8)
    items = {n: generate_text(5000 + n, rng.randint(15, 60)) for n in range(400)}
    texts = {n: generate_text(n, 200) for n in range(300)}
    for n in range(150):
        leak = replace_random_words(
            items[n], len(items[n].split()) * (n % 3) // 10, seed=n
        )
        texts[n] = (
            f"{generate_text(n, rng.randrange(90))} {leak.upper()} {generate_text(900 + n, n % 50)}"
        )
    docs_df = documents(spark, texts.items())
    flags_df = flag_contamination(docs_df, benchmark(spark, items.items()), search)
    actual = collect_flagged_pairs(flags_df)
    expected = brute_force_contaminated_pairs(texts, items)
    assert actual <= expected and len(actual) >= 0.98 * len(expected) >= 0.98 * 150


def test_detects_all_leak_types_in_low_dimensional_latent_space(spark: SparkSession):
    # The items, their answers and the perturbed copies are synthetic test data.
    items = [
        (n, generate_text(7000 + n, 40), f"answer{n}" if n % 5 == 4 else None)
        for n in range(600)
    ]
    texts = {n: generate_text(n, 200) for n in range(200)}
    for n, item, answer in items[:150]:
        words = tokenize_words(item)
        half_masked = [word if i % 2 else "x" for i, word in enumerate(words)]
        leak = [
            words[n % 28 :][:13],
            ["x" if i % 10 in (2, 5, 8) else word for i, word in enumerate(words)],
            [f"{word} x x" if i < 25 else word for i, word in enumerate(words[:28])],
            half_masked[:-5] + words[-5:],
            [*half_masked, answer],
        ][n % 5]
        texts[n] = (
            f"{generate_text(n, n)} {' '.join(leak)} {generate_text(900 + n, n % 50)}"
        )
    low_rank_config = LeakSearchConfig(max_terms=512, rank=64)
    flags_df = flag_contamination(
        documents(spark, texts.items()), benchmark(spark, items), low_rank_config
    )
    assert collect_flagged_pairs(flags_df) == {(n, n) for n in range(150)}


def test_flags_paraphrase_only_when_answer_is_present(spark: SparkSession):
    # The question and its answer are synthetic test data.
    question = "Which river flows through the old town of Velmora before it reaches the cold sea"
    paraphrase = (
        "Name the river that flows across the old town of Velmora and ends in the sea."
    )
    texts = [
        f"{generate_text(0)} {paraphrase} The Ashen Brook.",
        f"{generate_text(1)} {paraphrase} Who knows?",
    ]
    docs_df = documents(spark, enumerate([*texts, f"{generate_text(2)} Ashen Brook"]))
    flags_df = flag_contamination(
        docs_df, benchmark(spark, [(7, question, "Ashen Brook")])
    )
    assert collect_flagged_pairs(flags_df) == {(0, 7)}


def test_flags_excerpts_of_at_least_thirteen_words(spark: SparkSession):
    item = generate_text(6100, 40)
    excerpts = (" ".join(item.split()[10 : 10 + size]) for size in (12, 13))
    docs_df = documents(
        spark,
        ((n, f"{generate_text(n)} x {text} x") for n, text in enumerate(excerpts)),
    )
    assert collect_flagged_pairs(
        flag_contamination(docs_df, benchmark(spark, [(7, item)]))
    ) == {(1, 7)}


def test_flags_excerpts_spanning_chunks_of_long_item(spark: SparkSession):
    words = tokenize_words(generate_text(6200, 128))
    spans = [(58, 70), (52, 76), *((start, start + 13) for start in range(51, 65))]
    texts = [
        f"{generate_text(n)} x {' '.join(words[start:end])} x"
        for n, (start, end) in enumerate(spans)
    ]
    docs_df = documents(spark, enumerate(texts))
    items_df = benchmark(spark, [(7, " ".join(words))])
    assert collect_flagged_pairs(flag_contamination(docs_df, items_df)) == {
        (n, 7) for n in range(1, len(spans))
    }


def test_drop_contaminated_handles_edge_cases_and_long_or_frequent_items(
    spark: SparkSession,
):
    long_item = generate_text(6000, 600)
    frequent_item = generate_text(6001, 20)
    items = [
        (1, long_item),
        (2, frequent_item),
        (2, frequent_item),
        (None, generate_text(1007)),
        (3, None),
        (4, "the"),
    ]
    contaminated_rows = enumerate(
        [f"{generate_text(1, 30_000)} {long_item[1000:2500]}", *[frequent_item] * 90]
    )
    docs_df = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), *contaminated_rows])
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, items))
    assert clean_df.columns == docs_df.columns
    expected = Counter(make_edge_case_rows()) - Counter([(1006, generate_text(1007))])
    assert Counter(map(tuple, clean_df.select("doc_id", "text").collect())) == expected


def test_handles_empty_inputs(spark: SparkSession):
    docs_df = documents(spark, [(1, generate_text(1)), (1, None)])
    items_df = benchmark(spark, [(1, generate_text(1))])
    assert flag_contamination(documents(spark, []), items_df).collect() == []
    unflagged_row = (1, False, [], 0.0, 0.0, False)
    assert flag_contamination(docs_df, benchmark(spark, [])).collect() == [
        unflagged_row,
        unflagged_row,
    ]


def test_benchmark_leaks_query_on_sample_data(spark: SparkSession, sample_data: Path):
    data_dir = sample_data / "sf0.01"
    texts, items = (
        {
            row[id_col]: row["text"]
            for row in pq.read_table(data_dir / f"{name}.parquet").to_pylist()
        }
        for name, id_col in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    assert (
        collect_flagged_pairs(benchmark_leaks(spark, str(data_dir)))
        == brute_force_contaminated_pairs(texts, items)
        != set()
    )
