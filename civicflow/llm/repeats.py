"""Exact substring deduplication of a corpus using a distributed suffix array.

A *window* is a substring of the minimum repeat length. Shuffling one suffix per window would
multiply the corpus size by that length, so the suffix array is sparse. Results are still exact:

1. Each window selects an *anchor* (a minimizer) from its first positions based only on content, so
   identical windows select the same one. Adjacent windows usually share an anchor and are shuffled
   as one record: the suffix starting at the anchor, plus the bytes preceding it.
2. Identical windows have suffixes with the same prefix, whose hash is the ``lead`` column.
   Prefixes that occur only once are dropped.
3. Suffixes are range-partitioned by their leading bytes using sampled splitters. Each bucket sorts
   them forwards and backwards with multikey quicksort and finds duplicate windows from the longest
   common prefixes.
4. A skewed prefix, with more suffixes than the average bucket, is salted across several buckets.
   Each emits 128-bit digests of its distinct windows for that prefix for cross-bucket comparison.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    map_from_entries,
    pmod,
    struct,
    substring,
    transform_values,
    xxhash64,
)

from civicflow.llm.corpus import (
    ROW_KEY_TYPE,
    select_keyed_texts,
    checkpoint_to_storage,
    with_group_totals,
)
from civicflow.llm.suffix_sort import sort_strings
from civicflow.llm.words import (
    HASH_MULTIPLIER,
    iter_chunks,
    sliding_uint64_view,
    to_utf8_bytes,
)
from civicflow.session import get_shuffle_partitions

_SPLITTER_BYTES = 16
_STRETCH_BITS = 20
_SUFFIX_SCHEMA = f"row {ROW_KEY_TYPE}, lead long, parts int, ahead binary, behind binary, anchors array<int>"
_COVERAGE_SCHEMA = (
    f"row {ROW_KEY_TYPE}, anchors array<int>, back int, length int, digest binary"
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Minimum repeat length and target number of suffixes sorted per task (about 3 KB each)."""

    min_bytes: int = 400
    bucket_suffixes: int = 40_000

    def __post_init__(self) -> None:
        if self.min_bytes < 8 or self.bucket_suffixes < 1:
            raise ValueError(
                "repeats need 8 bytes or more, and buckets at least one suffix"
            )

    @property
    def lead_bytes(self) -> int:
        """Minimum number of bytes in a window at or after its anchor."""
        return max(8, self.min_bytes * 2 // 5)

    @property
    def choices(self) -> int:
        """Number of candidate anchor positions per window."""
        return self.min_bytes - self.lead_bytes + 1


def remove_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove repeated substrings, returning ``doc_id``, ``n_bytes``, ``spans`` and ``kept``.

    A UTF-8 byte is removed if it lies in a window that also occurs elsewhere, in the same document
    or another. All occurrences are removed. ``spans`` holds the maximal removed ``(start, end)``
    ranges, end exclusive. A span may split a character, so the remaining text, ``kept``, is binary.

    Null text is treated as empty, and texts shorter than a window are unchanged. Each row is a
    separate document regardless of ID, so duplicate rows count as repeats. Other columns are
    ignored.
    """
    texts = select_keyed_texts(docs)
    shared_prefixes = _find_shared_prefixes(texts, search)
    num_suffixes = shared_prefixes.agg(F.sum("suffixes")).first()[0] or 0
    num_buckets = max(
        math.ceil(num_suffixes / search.bucket_suffixes),
        get_shuffle_partitions(docs.sparkSession),
    )
    bucket_size = max(num_suffixes / num_buckets, 1)
    salt_counts = transform_values(
        "shared", lambda _, n: ceil(n / bucket_size).cast("int")
    )
    range_key = substring("ahead", 1, min(_SPLITTER_BYTES, search.lead_bytes))
    salt = pmod(xxhash64("row", "anchors"), "parts")
    coverage = checkpoint_to_storage(
        texts.join(shared_prefixes.select("row", salt_counts.alias("shared")), "row")
        .mapInArrow(partial(_emit_suffixes, search=search), _SUFFIX_SCHEMA)
        .repartitionByRange(num_buckets, range_key, "lead", salt)
        .mapInArrow(partial(_find_bucket_repeats, search=search), _COVERAGE_SCHEMA)
    )
    # Each bucket emits a window only once, so the bucket count bounds the rows per digest.
    cross_bucket_repeats = (
        coverage.where(col("digest").isNotNull())
        .withColumn("buckets", count("*").over(Window.partitionBy("digest")))
        .where(col("buckets") > 1)
        .drop("buckets")
    )
    coverage_by_row = (
        coverage.where(col("digest").isNull())
        .unionByName(cross_bucket_repeats)
        .groupBy("row")
        .agg(collect_set(struct("anchors", "back", "length")).alias("covers"))
    )
    return texts.join(coverage_by_row, "row", "left").mapInArrow(
        _remove_covered_spans,
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def _find_shared_prefixes(texts: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return each row's non-unique prefix hashes with their corpus-wide counts."""

    def emit_prefix_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            prefix_hashes = [
                [
                    _hash_prefix(suffix, search)
                    for (suffix, _), anchors in _extract_suffixes(text, search).items()
                    for _ in anchors[:2]
                ]
                for text in to_utf8_bytes(chunk["text"])
            ]
            yield chunk.select(["row"]).append_column(
                "leads", pa.array(prefix_hashes, pa.list_(pa.int64()))
            )

    prefixes = checkpoint_to_storage(
        texts.mapInArrow(emit_prefix_hashes, f"row {ROW_KEY_TYPE}, leads array<long>")
    )
    repeated_prefixes = with_group_totals(
        prefixes.select("row", explode("leads").alias("lead")),
        key="lead",
        spread="row",
        totals={"uses": count("*")},
        having=col("uses") > 1,
    )
    return checkpoint_to_storage(
        repeated_prefixes.groupBy("row").agg(
            map_from_entries(collect_set(struct("lead", "uses"))).alias("shared"),
            count("*").alias("suffixes"),
        )
    )


def _extract_suffixes(
    text: bytes, search: RepeatSearchConfig
) -> dict[tuple[bytes, bytes], list[int]]:
    """Group a text's anchor positions by the suffix and left context their windows cover."""
    anchors_by_content = defaultdict(list)
    window_size = search.min_bytes
    block_size = (1 << _STRETCH_BITS) - search.choices
    for offset in range(0, len(text) - window_size + 1, block_size):
        anchors = (
            _select_anchors(
                text[offset : offset + block_size + window_size - 1], search
            )
            + offset
        )
        boundaries = np.flatnonzero(anchors[1:] != anchors[:-1])
        run_ends = np.append(boundaries, len(anchors) - 1)
        first = offset
        for anchor, last in zip(
            anchors[run_ends].tolist(), (run_ends + offset).tolist()
        ):
            anchors_by_content[
                text[anchor : last + window_size], text[first:anchor]
            ].append(anchor)
            first = last + 1
    return anchors_by_content


def _select_anchors(text: bytes, search: RepeatSearchConfig) -> np.ndarray:
    """Return each window's anchor: the leftmost candidate position with the lowest 8-byte hash."""
    positions = np.arange(len(text) - search.lead_bytes + 1, dtype=np.uint64)
    position_mask = np.uint64((1 << _STRETCH_BITS) - 1)
    min_hashes = (
        sliding_uint64_view(text)[: len(positions)] * HASH_MULTIPLIER & ~position_mask
        | positions
    )
    width = 1
    while step := min(width, search.choices - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width += step
    return (min_hashes & position_mask).view(np.int64)


def _hash_prefix(suffix: bytes, search: RepeatSearchConfig) -> int:
    return xxhash.xxh3_64_intdigest(suffix[: search.lead_bytes]) >> 1


def _emit_suffixes(
    batches: Iterator[pa.RecordBatch], search: RepeatSearchConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        records = []
        for row, (text, shared_prefixes) in enumerate(
            zip(to_utf8_bytes(chunk["text"]), chunk["shared"].to_pylist())
        ):
            salt_counts = dict(shared_prefixes)
            for (suffix, left_context), anchors in _extract_suffixes(
                text, search
            ).items():
                if (prefix_hash := _hash_prefix(suffix, search)) in salt_counts:
                    records.append(
                        (
                            row,
                            prefix_hash,
                            salt_counts[prefix_hash],
                            suffix,
                            left_context[::-1],
                            anchors,
                        )
                    )
        if records:
            rows, prefix_hashes, salt_counts, suffixes, reversed_contexts, anchors = (
                zip(*records)
            )
            yield pa.record_batch(
                {
                    "row": chunk["row"].take(pa.array(rows)),
                    "lead": pa.array(prefix_hashes, pa.int64()),
                    "parts": pa.array(salt_counts, pa.int32()),
                    "ahead": pa.array(suffixes, pa.binary()),
                    "behind": pa.array(reversed_contexts, pa.binary()),
                    "anchors": pa.array(anchors, pa.list_(pa.int32())),
                }
            )


def _find_bucket_repeats(
    batches: Iterator[pa.RecordBatch], search: RepeatSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's repeated ranges: ``length`` bytes starting ``back`` bytes before an anchor.

    Rows with a ``digest`` are single windows that count as repeats only if another bucket emits
    the same digest.
    """
    if not (nonempty_batches := [batch for batch in batches if batch.num_rows]):
        return
    bucket = pa.concat_batches(nonempty_batches)
    nonempty_batches.clear()
    suffixes = bucket["ahead"].to_pylist()
    reversed_contexts = bucket["behind"].to_pylist()
    sorted_suffixes = sort_strings(suffixes)
    sorted_contexts = sort_strings(reversed_contexts)
    min_lookback = search.min_bytes - pc.binary_length(bucket["ahead"]).to_numpy()
    max_lookback = pc.binary_length(bucket["behind"]).to_numpy()
    is_salted = bucket["parts"].to_numpy() > 1
    repeats_in_doc = pc.list_value_length(bucket["anchors"]).to_numpy() > 1
    min_match_lookback = np.where(repeats_in_doc, min_lookback, search.choices)
    max_match_lookback = np.where(repeats_in_doc, max_lookback, -1)
    for lookback in range(search.choices):
        lookahead = search.min_bytes - lookback
        window_ids = pd.Index(
            sorted_suffixes.classes(lookahead) << 32 | sorted_contexts.classes(lookback)
        )
        is_duplicate = window_ids.duplicated(keep=False)
        np.minimum(
            min_match_lookback, lookback, out=min_match_lookback, where=is_duplicate
        )
        np.maximum(
            max_match_lookback, lookback, out=max_match_lookback, where=is_duplicate
        )
        if len(
            candidate_rows := np.flatnonzero(
                is_salted & (min_lookback <= lookback) & (lookback <= max_lookback)
            )
        ):
            rows = candidate_rows[~window_ids[candidate_rows].duplicated()]
            windows = (
                reversed_contexts[row][:lookback][::-1] + suffixes[row][:lookahead]
                for row in rows
            )
            digests = list(map(xxhash.xxh3_128_digest, windows))
            yield _build_coverage_batch(
                bucket, rows, lookback, search.min_bytes, digests
            )
    rows = np.flatnonzero(max_match_lookback >= 0)
    lengths = search.min_bytes + max_match_lookback[rows] - min_match_lookback[rows]
    yield _build_coverage_batch(
        bucket, rows, max_match_lookback[rows], lengths, [None] * len(rows)
    )


def _build_coverage_batch(
    bucket: pa.RecordBatch,
    rows: np.ndarray,
    lookback: np.ndarray | int,
    length: np.ndarray | int,
    digests: list[bytes | None],
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "row": bucket["row"].take(rows),
            "anchors": bucket["anchors"].take(rows),
            "back": np.full(len(rows), lookback, np.int32),
            "length": np.full(len(rows), length, np.int32),
            "digest": pa.array(digests, pa.binary()),
        }
    )


def _remove_covered_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts = to_utf8_bytes(chunk["text"])
        spans = []
        deduped_texts = []
        for text, coverage in zip(texts, chunk["covers"].to_pylist()):
            spans.append(merged := _merge_spans(coverage or []))
            bounds = [0, *(bound for span in merged for bound in span), len(text)]
            deduped_texts.append(
                b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        yield pa.record_batch(
            {
                "doc_id": chunk["row"].field("doc_id"),
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(spans, _SPANS_TYPE),
                "kept": pa.array(deduped_texts, pa.binary()),
            }
        )


def _merge_spans(coverage: list[dict]) -> list[tuple[int, int]]:
    merged = []
    for start, length in sorted(
        (anchor - entry["back"], entry["length"])
        for entry in coverage
        for anchor in entry["anchors"]
    ):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], start + length))
        else:
            merged.append((start, start + length))
    return merged
