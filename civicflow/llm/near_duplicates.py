"""Cluster near-duplicate documents using DartMinHash LSH banding and exact verification.

Two texts are linked if the weighted Jaccard similarity of their word shingles, weighted by
frequency, meets a threshold. A class is a connected component of the resulting graph. Buckets are
neither expanded into all pairs nor capped in size:

1. Exact duplicates are collapsed into one node.
2. The members of each LSH bucket are compared with its first member. This connects a cluster of
   duplicates of any size with only a few comparisons per member.
3. Buckets whose remaining members still span several classes are resolved exactly with prefix
   filtering. Texts that can meet the threshold must share one of their rarest shingles, so members
   that share only a common passage are never compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    every,
    explode,
    greatest,
    least,
    min_by,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from civicflow.llm.corpus import (
    ROW_KEY_TYPE,
    select_keyed_texts,
    row_key,
    salted_join,
    checkpoint_to_storage,
    with_group_totals,
    exclude_rows,
    working_tables,
)
from civicflow.llm.darts import compute_band_keys, compute_dart_signatures
from civicflow.llm.words import (
    group_offsets,
    iter_chunks,
    group_positions,
    mix64,
    tokenize_normalized,
    count_hashes,
    to_utf8_bytes,
    hash_word_ngrams,
)
from civicflow.operators.graphs import with_connected_group
from civicflow.sources.scratch import Materialize

# Prevents floating-point error from rejecting a similarity exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings. The default bands miss 3 in a million pairs at 0.8."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5


def find_near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id among its near duplicates.

    Case and punctuation are ignored. A text shorter than the shingle size forms a single shingle,
    and a text without words matches only an identical one; null is treated as empty. A row without
    an id takes the class of an identical text that has one, or else gets a null class. Different
    texts sharing an id count as one document with the edges of both. Other columns are ignored.
    """
    return _materialize_classes(docs, config).select("row.doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each class from `find_near_duplicate_classes`.

    All columns are preserved. Rows with the same id and text are deduplicated to one row, and one
    row is kept for each text that has no id.
    """
    is_representative = col("row.doc_id").eqNullSafe(col("class_id"))
    duplicate_keys = checkpoint_to_storage(
        _materialize_classes(docs, config)
        .groupBy("row")
        .agg(every(is_representative).alias("first"), count("*").alias("rows"))
        .filter(~col("first") | (col("rows") > 1))
    )
    repeated_representatives = duplicate_keys.filter("first").select("row")
    unique_docs = exclude_rows(docs, duplicate_keys)
    if repeated_representatives.isEmpty():
        return unique_docs
    deduplicated = (
        docs.select(row_key().alias("row"), struct("*").alias("doc"))
        .join(repeated_representatives, "row", "semi")
        .groupBy("row")
        .agg(min_by("doc", xxhash64(to_json("doc"))).alias("doc"))
    )
    return unique_docs.union(deduplicated.select("doc.*"))


def _materialize_classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    with working_tables(docs.sparkSession) as materialize:
        return checkpoint_to_storage(
            _assign_class_ids(select_keyed_texts(docs), config, materialize)
        )


def _assign_class_ids(
    texts: DataFrame, config: SimilarityConfig, materialize: Materialize
) -> DataFrame:
    signatures = materialize(_compute_signatures(texts, config))
    nodes = materialize(
        with_group_totals(
            signatures,
            key="digest",
            spread="row",
            totals={"first": F.min("row.doc_id"), "copies": count("*")},
            having=col("copies") > 1,
            how="left",
        ).select("row", "bands", coalesce("first", "row.doc_id").alias("node"))
    )
    bucket_members = materialize(
        with_group_totals(
            nodes.filter("node = row.doc_id").select(
                "node", explode("bands").alias("bucket")
            ),
            key="bucket",
            spread="node",
            totals={"first": F.min("node"), "last": F.max("node")},
            having=col("first") < col("last"),
        ).drop("last")
    )
    candidate_nodes = bucket_members.select("node").distinct()
    node_texts = texts.select(col("row.doc_id").alias("node"), "text")
    node_shingles = materialize(
        _compute_shingles(node_texts.join(candidate_nodes, "node", "semi"), config)
    )
    groups = _find_connected_groups(
        bucket_members, node_shingles, config.threshold, materialize
    )
    return salted_join(nodes.drop("bands"), groups, "node", "row", "left").select(
        "row", coalesce("group", "node").alias("class_id")
    )


def _find_connected_groups(
    bucket_members: DataFrame,
    node_shingles: DataFrame,
    threshold: float,
    materialize: Materialize,
) -> DataFrame:
    """Return each bucket member's ``node`` and its connected component, ``group``."""

    def verify_and_merge(groups: DataFrame, pairs: DataFrame) -> DataFrame:
        if (pairs := materialize(pairs.distinct())).isEmpty():
            return groups
        return _merge_groups(
            groups, _filter_similar_pairs(pairs, node_shingles, threshold), materialize
        )

    other_members = bucket_members.filter(col("node") != col("first"))
    groups = node_shingles.select("node", col("node").alias("group")).distinct()
    groups = verify_and_merge(
        groups, other_members.select("node", col("first").alias("other"))
    )
    unresolved = _filter_cross_group_keys(
        other_members.join(groups, "node"), "bucket"
    ).select("node", "group")
    prefixes = materialize(
        _get_prefix_shingles(
            node_shingles.join(materialize(unresolved.distinct()), "node"), threshold
        )
    )
    # Compare against each shingle's likeliest match (its hub) first to keep the final join small.
    candidates = materialize(_find_cross_group_candidates(prefixes, groups))
    if candidates.isEmpty():
        return groups
    hub_pairs = candidates.filter(_is_candidate_pair(col("holder"), col("hub")))
    groups = verify_and_merge(
        groups, hub_pairs.select("node", col("hub.node").alias("other"))
    )
    candidates = materialize(_find_cross_group_candidates(prefixes, groups))
    outside_hub_group = candidates.filter(col("group") != col("hub.group")).select(
        "shingle", col("holder").alias("outsider")
    )
    remaining_pairs = salted_join(
        candidates, outside_hub_group, "shingle", "node"
    ).filter(
        _is_candidate_pair(col("holder"), col("outsider"))
        & ((col("group") == col("hub.group")) | (col("node") < col("outsider.node")))
    )
    return verify_and_merge(
        groups, remaining_pairs.select("node", col("outsider.node").alias("other"))
    )


def _filter_cross_group_keys(
    df: DataFrame, key: str, **aggregations: Column
) -> DataFrame:
    """Keep rows whose ``key`` occurs in more than one ``group``, adding per-key aggregations."""
    group_range = {"lowest": F.min("group"), "highest": F.max("group")}
    spans_groups = col("lowest") < col("highest")
    return with_group_totals(
        df, key, "node", group_range | aggregations, spans_groups
    ).drop(*group_range)


def _get_prefix_shingles(node_shingles: DataFrame, threshold: float) -> DataFrame:
    """Return the shingles that could be the rarest one a node shares with a match in another group.

    Such a match can share only that shingle and more frequent ones, so ``reach`` is an upper bound
    on its size.
    """
    exploded = node_shingles.select(
        "node",
        "group",
        F.size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    by_frequency_desc = Window.partitionBy("node", "size").orderBy(
        desc("holders"), "shingle"
    )
    max_overlap, size = col("left"), col("size")
    return (
        _filter_cross_group_keys(exploded, "shingle", holders=count("*"))
        .withColumn("left", row_number().over(by_frequency_desc))
        .filter(max_overlap >= threshold * size - _ROUNDING_TOLERANCE)
        .withColumn(
            "reach", max_overlap + max_overlap / threshold - size + _ROUNDING_TOLERANCE
        )
        .select("shingle", "node", "size", "reach")
    )


def _find_cross_group_candidates(prefixes: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the nodes per prefix shingle that may still link groups, with the shingle's ``hub``."""
    postings = prefixes.join(groups, "node").withColumn(
        "holder", struct("reach", "size", "node", "group")
    )
    cross_group = _filter_cross_group_keys(
        postings, "shingle", hub=F.max("holder"), smallest=F.min("size")
    )
    sizes_compatible = (col("smallest") <= col("reach")) & (
        col("size") <= col("hub.reach")
    )
    return cross_group.filter(sizes_compatible).select(
        "shingle", "node", "group", "holder", "hub"
    )


def _is_candidate_pair(left: Column, right: Column) -> Column:
    sizes_compatible = (left["size"] <= right["reach"]) & (
        right["size"] <= left["reach"]
    )
    return (left["group"] != right["group"]) & sizes_compatible


def _merge_groups(
    groups: DataFrame, new_edges: DataFrame, materialize: Materialize
) -> DataFrame:
    """Recompute the connected components after adding edges from ``node`` to ``other``."""
    edges = new_edges.union(groups).filter(col("node") != col("other"))
    ordered_edges = edges.select(
        least("node", "other").alias("low"), greatest("node", "other").alias("high")
    )
    return materialize(
        with_connected_group(
            groups.select("node"), materialize(ordered_edges).distinct(), []
        )
    )


def _filter_similar_pairs(
    pairs: DataFrame, node_shingles: DataFrame, threshold: float
) -> DataFrame:
    """Keep the (``node``, ``other``) pairs whose exact similarity meets the threshold."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_similar = []
            for left, right in zip(batch["shingles"], batch["theirs"]):
                combined = np.sort(
                    np.concatenate([left.values.to_numpy(), right.values.to_numpy()])
                )
                overlap = np.count_nonzero(combined[1:] == combined[:-1])
                is_similar.append(
                    overlap
                    >= threshold * (len(combined) - overlap) - _ROUNDING_TOLERANCE
                )
            yield batch.select(["node", "other"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    other_shingles = node_shingles.toDF("other", "theirs")
    pair_shingles = salted_join(
        pairs.join(node_shingles, "node"), other_shingles, "other", "node"
    )
    return pair_shingles.mapInArrow(verify_pairs, "node long, other long")


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row key with its text ``digest`` and its LSH band keys, ``bands``."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingle_counts = _count_shingles(chunk["text"], config.shingle_words)
            signatures = compute_dart_signatures(
                *shingle_counts, config.bands * config.band_rows
            )
            band_keys = compute_band_keys(signatures, config.bands)
            yield pa.record_batch(
                {
                    "row": chunk["row"],
                    "digest": [
                        xxhash.xxh3_128_digest(text)
                        for text in to_utf8_bytes(chunk["text"])
                    ],
                    "bands": pa.array(list(band_keys), pa.list_(pa.int64())),
                }
            )

    return texts.mapInArrow(
        hash_batches, f"row {ROW_KEY_TYPE}, digest binary, bands array<long>"
    )


def _compute_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each node's ``shingles``, numbering repeats so set overlap equals weighted overlap."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            text_indices, shingles, counts = _count_shingles(
                chunk["text"], config.shingle_words
            )
            shingle_indices, occurrences = group_positions(counts)
            occurrence_hashes = (
                mix64(shingles[shingle_indices]).view(np.int64) + occurrences
            )
            offsets = group_offsets(np.bincount(text_indices[shingle_indices])).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "node": chunk["node"],
                    "shingles": pa.ListArray.from_arrays(offsets, occurrence_hashes),
                }
            )

    return texts.mapInArrow(shingle_batches, "node long, shingles array<long>")


def _count_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each text's shingles with `count_hashes`. Every text has at least one shingle."""
    words = tokenize_normalized(texts)
    starts, hashes = hash_word_ngrams(words, shingle_words)
    short_text_indices = np.flatnonzero(words.counts < shingle_words)
    short_text_hashes = [
        xxhash.xxh3_64_intdigest(
            words.hashes[words.bounds[index] : words.bounds[index + 1]].tobytes()
            or texts[index].as_buffer()
        )
        for index in short_text_indices
    ]
    return count_hashes(
        np.concatenate([words.owners[starts], short_text_indices]),
        np.concatenate([hashes, np.array(short_text_hashes, np.uint64)]),
    )
