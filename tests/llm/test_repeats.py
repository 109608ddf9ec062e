"""Test repeated-substring removal against a brute-force count of every byte window."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import SparkSession

from civicflow.llm.queries import repeat_removal
from civicflow.llm.repeats import RepeatSearchConfig, remove_repeats
from civicflow.llm.suffix_sort import sort_strings
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force_span_removal(rows: list[tuple], min_bytes: int) -> Counter:
    """Return the expected (doc_id, removed spans, remaining bytes) tuples as a multiset."""
    encoded_texts = [(text or "").encode() for _, text in rows]
    hashes_by_doc = [
        [hash(raw[i : i + min_bytes]) for i in range(len(raw) - min_bytes + 1)]
        for raw in encoded_texts
    ]
    counts = Counter(window_hash for hashes in hashes_by_doc for window_hash in hashes)
    expected = Counter()
    for (doc_id, _), raw, hashes in zip(rows, encoded_texts, hashes_by_doc):
        removal_mask = bytearray(len(raw))
        for start in (
            i for i, window_hash in enumerate(hashes) if counts[window_hash] > 1
        ):
            removal_mask[start : start + min_bytes] = b"\1" * min_bytes
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(raw)), removal_mask.__getitem__)
            if is_removed
        )
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        expected[
            doc_id,
            spans,
            bytes(
                byte for byte, is_removed in zip(raw, removal_mask) if not is_removed
            ),
        ] += 1
    return expected


def assert_matches_brute_force(
    spark: SparkSession, rows: list[tuple], search: RepeatSearchConfig
) -> None:
    result = remove_repeats(
        with_conflicting_columns(documents(spark, rows)), search
    ).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept)) for row in result
    )
    assert actual == brute_force_span_removal(rows, search.min_bytes)


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0é", max_size=24).map(str.encode), min_size=1, max_size=40))
def test_multikey_quicksort_returns_sort_order_and_lcp_array(strings: list[bytes]):
    order, lcp = sort_strings(strings)
    sorted_strings = [strings[i] for i in order]
    assert sorted_strings == sorted(strings, key=lambda string: string + b"\xff")
    assert list(lcp[1:]) == [
        len(os.path.commonprefix(pair))
        for pair in zip(sorted_strings, sorted_strings[1:])
    ]


@pytest.mark.parametrize("bucket_suffixes", [40_000, 25])
def test_removes_random_repeats_in_two_letter_alphabet(
    spark: SparkSession, bucket_suffixes: int
):
    rng = random.Random(4)
    rows = [
        (n, "".join(rng.choices("ab", [4, 1], k=rng.randrange(80)))) for n in range(60)
    ]
    assert_matches_brute_force(spark, rows, RepeatSearchConfig(18, bucket_suffixes))


def test_matches_frequent_passage_across_buckets(spark: SparkSession):
    rng = random.Random(5)
    passage = generate_text(5)[:380].encode("ascii", "replace").decode()

    def generate_padding() -> str:
        return "".join(rng.choices("xy", [5, 1], k=rng.randrange(30)))

    rows = [(n, generate_padding() + passage + generate_padding()) for n in range(90)]
    assert_matches_brute_force(spark, rows, RepeatSearchConfig(bucket_suffixes=20))


def test_handles_boundary_conditions_and_edge_case_rows(spark: SparkSession):
    below_threshold = generate_text(6).encode().hex()[:399]
    at_threshold = generate_text(7).encode().hex()[:400]
    rows = [
        *enumerate(
            [
                f"A{below_threshold}B",
                f"C{below_threshold}D",
                f"E{at_threshold}F",
                at_threshold,
                "z" * 400,
                "y" * 401,
            ]
        ),
        (10, generate_text(8, 300)),
        (11, replace_random_words(generate_text(8, 300), 3, seed=1)),
        (12, "é" + generate_text(9) + "ü and once more ©" + generate_text(9) + "û"),
        (13, "over and " * 200),
        *make_edge_case_rows(long_words=180_000),
        (
            14,
            generate_text(1004, 180_000)
            .encode()[1_047_900:1_049_000]
            .decode(errors="ignore"),
        ),
    ]
    assert_matches_brute_force(spark, rows, RepeatSearchConfig())


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(1))]], ids=["empty", "no repeats"]
)
def test_handles_input_without_repeats(spark: SparkSession, rows: list[tuple]):
    assert_matches_brute_force(spark, rows, RepeatSearchConfig())


def test_repeat_removal_query_on_sample_data(spark: SparkSession, sample_data: Path):
    data_dir = sample_data / "sf0.001"
    docs = pq.read_table(data_dir / "documents.parquet").to_pylist()
    expected = {
        (
            doc_id,
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, spans, remaining_bytes in brute_force_span_removal(
            [(doc["doc_id"], doc["text"]) for doc in docs], 400
        )
    }
    assert (
        set(repeat_removal(spark, str(data_dir)).drop("n_bytes").collect()) == expected
    )
