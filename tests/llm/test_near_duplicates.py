"""Test near-duplicate clustering against all-pairs comparison, and MinHash signature accuracy."""

import random
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from civicflow.llm.darts import compute_dart_signatures
from civicflow.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from civicflow.llm.queries import duplicate_classes
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force_clusters(texts: dict[int, str]) -> dict[int, int]:
    def count_shingles(text: str) -> Counter:
        words = re.findall(r"[^\W_]+", text.lower())
        shingles = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        return Counter(shingles or [tuple(words) or text])

    shingle_counts = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    clusters = {doc_id: doc_id for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingle_counts.items(), 2):
        intersection = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        if intersection and 5 * intersection >= 4 * (
            left.total() + right.total() - intersection
        ):
            min_id, max_id = sorted((clusters[left_id], clusters[right_id]))
            clusters = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return clusters


@pytest.mark.parametrize("elements", [1, 30, 20_000])
def test_signature_match_rate_estimates_weighted_jaccard_similarity(elements: int):
    weights = np.random.default_rng(elements).uniform(0.1, 4, (2, elements))
    set_ids, element_ids = np.divmod(np.arange(2 * elements), elements)
    left_signature, right_signature = compute_dart_signatures(
        set_ids, element_ids, weights.ravel(), 4000
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(left_signature == right_signature) == pytest.approx(
        similarity, abs=0.03
    )
    unbatched_signature = compute_dart_signatures(
        set_ids[:elements], element_ids[:elements], weights[1], 4000
    )
    assert (
        np.isfinite(right_signature).all()
        and (unbatched_signature == right_signature).all()
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(bands=8, band_rows=1)]
)
def test_clusters_match_brute_force_with_large_lsh_buckets(
    spark: SparkSession, similarity: SimilarityConfig
):
    rng = random.Random(6)
    texts = [
        replace_random_words(generate_text(n % 3, 150), rng.randint(2, 4), seed=n)
        for n in range(150)
    ]
    texts += [
        f"{generate_text(10, 100)} {generate_text(200 + n, rng.randint(8, 40))}"
        for n in range(60)
    ]
    for n in range(30):
        texts.append(
            replace_random_words(
                texts[-1] if n else generate_text(11, 150), 2, seed=500 + n
            )
        )
    texts += [generate_text(300 + n) for n in range(20)]
    rng.shuffle(texts)
    expected = brute_force_clusters(dict(enumerate(texts)))
    clusters_df = find_near_duplicate_classes(
        documents(spark, enumerate(texts)), similarity
    )
    assert dict(clusters_df.collect()) == expected
    assert 40 < len(set(expected.values())) < 220


def test_threshold_is_inclusive_and_shingles_are_weighted_by_count(spark: SparkSession):
    words = [f"w{n}" for n in range(200)]
    word_lists = [
        words[:54],
        words[:44],
        words[100:154],
        words[100:143],
        ["ha"] * 20,
        ["ha"] * 60,
    ]
    rows = enumerate([*map(" ".join, word_lists), "Oh, well!", "oh well", "?!", "!?"])
    clusters = dict(find_near_duplicate_classes(documents(spark, rows)).collect())
    assert [clusters[n] for n in range(10)] == [0, 0, 2, 3, 4, 5, 6, 6, 8, 9]


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark: SparkSession):
    duplicates = [(2000 + n, generate_text(1005)) for n in range(300)]
    rows = [
        *make_edge_case_rows(),
        *duplicates,
        (3000, replace_random_words(generate_text(1004, 30_000), 50, seed=1)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = set(make_edge_case_rows()) - {(1002, ""), (None, None)}
    assert Counter(
        map(tuple, deduplicated_df.select("doc_id", "text").collect())
    ) == Counter(expected)


def test_handles_empty_input(spark: SparkSession):
    assert find_near_duplicate_classes(documents(spark, [])).collect() == []


def test_duplicate_classes_query_on_sample_data(spark: SparkSession, sample_data: Path):
    data_dir = sample_data / "sf0.001"
    docs = pq.read_table(data_dir / "documents.parquet").to_pylist()
    clusters_df = duplicate_classes(spark, str(data_dir)).select("doc_id", "class_id")
    assert dict(clusters_df.collect()) == brute_force_clusters(
        {doc["doc_id"]: doc["text"] for doc in docs}
    )
