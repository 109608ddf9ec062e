"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

1. Encode every text as word IDs from the benchmark vocabulary, once, for later passes to reuse.
2. Split all documents into TF-IDF weighted passages. A randomised SVD of the corpus and benchmark
   passages, with both sides weighted equally, gives the latent space.
3. Compare each window of two adjacent passages with every item segment by cosine similarity.
   The latent space loses resolution as the benchmark grows, so windows near a lexical fingerprint
   match, which every leak must have, are also candidates regardless of their similarity.
4. Verify each candidate's context with an exact check: a long common subsequence with the segment,
   a shorter one together with the item's answer, or a contiguous excerpt.

No text is shuffled. The benchmark is processed in blocks to bound the data collected to the driver
and sent to tasks.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from civicflow.llm.benchmark_terms import BenchmarkTerms, ItemSegment
from civicflow.llm.corpus import (
    ROW_KEY_TYPE,
    select_keyed_texts,
    checkpoint_to_storage,
    text_or_empty,
    exclude_rows,
    working_tables,
)
from civicflow.llm.latent import SparseRows, right_singular_vectors, sum_arrays
from civicflow.llm.leak_traces import LeakTraces
from civicflow.llm.words import group_offsets, iter_chunks, group_positions
from civicflow.sources.scratch import Materialize
from civicflow.sources.tables import create_empty_df

_LEAK_SCHEMA = f"row {ROW_KEY_TYPE}, item_id long, cosine double, lcs_share double, has_answer boolean"
_SEGMENTS_PER_BATCH = 1024


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for passage indexing, candidate retrieval and leak verification.

    * The benchmark is processed ``block_bytes`` at a time, using at most ``max_terms`` columns
      reduced to ``rank`` dimensions. Terms in more than ``stop_share`` of all passages are dropped,
      except the rarer half of each segment's observed terms, so widely copied items are still found.
    * A candidate must reach ``min_cosine``, and its projection onto the segment vector must exceed
      ``min_projection`` of that vector's norm, which rules out single-word overlaps. `LeakTraces`
      matches bypass both, so neither these thresholds nor the dimensionality cause missed leaks.
    * A leak contains ``copy_share`` of a segment's words in order, ``paraphrase_share`` plus the
      answer, or ``excerpt_words`` consecutive words of the item. Items shorter than
      ``min_item_words`` words are skipped because they would match by chance.
    """

    passage_words: int = 32
    block_bytes: int = 4 << 20
    max_terms: int = 1 << 15
    stop_share: float = 0.01
    rank: int = 256
    power_iterations: int = 1
    min_cosine: float = 0.3
    min_projection: float = 0.15
    copy_share: float = 0.7
    paraphrase_share: float = 0.4
    excerpt_words: int = 13
    min_item_words: int = 5
    seed: int = 0


def flag_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and the strongest evidence for every row.

    ``benchmark_df`` has ``item_id``, ``text`` and optionally ``answer``. Matching ignores case and
    punctuation. Null and empty texts are clean, as are all rows if the benchmark is empty. Clean
    rows have no item IDs and 0 for ``cosine`` and ``lcs_share``. Null and duplicate IDs pass through
    unchanged. An item with a null ID flags a row but is not listed. Other columns are ignored.
    """
    evidence_df = (
        _find_leaks(docs_df, benchmark_df, search)
        .groupBy("row")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            *(
                F.max(name).alias(name)
                for name in ("cosine", "lcs_share", "has_answer")
            ),
        )
    )
    return (
        select_keyed_texts(docs_df)
        .select("row")
        .join(evidence_df, "row", "left")
        .select(
            "row.doc_id",
            col("item_ids").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            "cosine",
            "lcs_share",
            "has_answer",
        )
        .fillna({"cosine": 0.0, "lcs_share": 0.0, "has_answer": False})
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return the rows that `flag_contamination` considers clean, preserving all columns."""
    return exclude_rows(docs_df, _find_leaks(docs_df, benchmark_df, search))


def lcs_length(pattern: list[int], words: list[int]) -> int:
    """Return the longest common subsequence length using the Allison-Dix bit-parallel algorithm."""
    position_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        position_masks[word] |= 1 << position
    unmatched = full_mask = (1 << len(pattern)) - 1
    for word in words:
        if word in position_masks:
            matches = unmatched & position_masks[word]
            unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(pattern) - unmatched.bit_count()


def _find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    answer_col = (
        text_or_empty("answer") if "answer" in benchmark_df.columns else lit("")
    )
    items_df = benchmark_df.select(
        col("item_id").cast("long"),
        text_or_empty().alias("text"),
        answer_col.alias("answer"),
    ).distinct()
    total_bytes = (
        items_df.agg(F.sum(octet_length("text") + octet_length("answer") + 8)).first()[
            0
        ]
        or 0
    )
    num_blocks = math.ceil(total_bytes / search.block_bytes)
    leaks_df = create_empty_df(docs_df.sparkSession, _LEAK_SCHEMA)
    for block in range(num_blocks):
        block_items = items_df.filter(
            pmod(xxhash64(*items_df.columns), lit(num_blocks)) == block
        ).collect()
        terms = BenchmarkTerms.of(
            sorted(block_items, key=lambda item: (item.text, item.answer)),
            part_words=2 * search.passage_words,
            min_words=search.min_item_words,
            max_width=search.max_terms,
            excerpt_words=search.excerpt_words,
        )
        if terms.parts:
            with working_tables(docs_df.sparkSession) as materialize:
                leaks_df = leaks_df.union(
                    checkpoint_to_storage(
                        _find_block_leaks(
                            select_keyed_texts(docs_df), terms, search, materialize
                        )
                    )
                )
    return leaks_df


def _find_block_leaks(
    texts_df: DataFrame,
    terms: BenchmarkTerms,
    search: LeakSearchConfig,
    materialize: Materialize,
) -> DataFrame:
    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            encoded = [word_ids.tobytes() for word_ids in terms.numbered(chunk["text"])]
            yield pa.record_batch({"row": chunk["row"], "words": encoded})

    def vectorize_passages(
        batches: Iterator[pa.RecordBatch], weights: np.ndarray
    ) -> Iterator[SparseRows]:
        for chunk in iter_chunks(batches, "words"):
            yield terms.passages(
                _decode_word_ids(chunk, terms), search.passage_words, weights
            )[0]

    def count_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for matrix in vectorize_passages(batches, np.ones(terms.width, np.float32)):
            yield np.append(
                np.bincount(matrix.columns, minlength=terms.width), matrix.height
            )

    def multiply_gram(dense: np.ndarray) -> np.ndarray:
        def compute_partial_products(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            return (
                matrix.unit().gram_times(dense)
                for matrix in vectorize_passages(batches, weights)
            )

        corpus_product = sum_arrays(
            encoded_df, dense.shape, np.float32, compute_partial_products
        ) / max(num_passages, 1)
        return (
            corpus_product
            + segment_matrix.unit().gram_times(dense) / segment_matrix.height
        )

    encoded_df = materialize(
        texts_df.mapInArrow(encode_texts, f"row {ROW_KEY_TYPE}, words binary")
    )
    counts = sum_arrays(encoded_df, (terms.width + 1,), np.int64, count_frequencies)
    num_passages = int(counts[-1])
    weights = _compute_term_weights(counts[:-1], num_passages, terms, search)
    segment_matrix = _vectorize_segments(terms, weights, search)
    basis = right_singular_vectors(
        multiply_gram, terms.width, search.rank, search.power_iterations, search.seed
    )
    fingerprints = LeakTraces.of(
        terms.parts,
        search.copy_share,
        search.paraphrase_share,
        search.excerpt_words,
        answer_words=search.min_item_words,
    )
    index = _BenchmarkIndex(
        terms, weights, basis, segment_matrix.times(basis), fingerprints
    )
    return encoded_df.mapInArrow(
        partial(_search_partition, index=index, search=search), _LEAK_SCHEMA
    )


@dataclass(frozen=True)
class _BenchmarkIndex:
    terms: BenchmarkTerms
    weights: np.ndarray
    basis: np.ndarray
    part_vectors: np.ndarray
    traces: LeakTraces


def _compute_term_weights(
    frequencies: np.ndarray,
    num_passages: int,
    terms: BenchmarkTerms,
    search: LeakSearchConfig,
) -> np.ndarray:
    """Return each column's passage-level IDF weight, or 0 for stop terms."""
    keep_mask = frequencies <= search.stop_share * num_passages
    segment_matrix = _vectorize_segments(
        terms, np.ones(terms.width, np.float32), search
    )
    for columns in np.split(
        segment_matrix.columns, np.flatnonzero(np.diff(segment_matrix.rows)) + 1
    ):
        if len(observed := columns[frequencies[columns] > 0]):
            keep_mask[
                observed[frequencies[observed] <= np.median(frequencies[observed])]
            ] = True
    return (
        keep_mask * (1 + np.log((1 + num_passages) / np.maximum(frequencies, 1)))
    ).astype(np.float32)


def _vectorize_segments(
    terms: BenchmarkTerms, weights: np.ndarray, search: LeakSearchConfig
) -> SparseRows:
    segment_words = [segment.words for segment in terms.parts]
    return terms.passages(segment_words, 2 * search.passage_words, weights)[0]


def _decode_word_ids(chunk: pa.RecordBatch, terms: BenchmarkTerms) -> list[np.ndarray]:
    dtype = terms.number_type
    return [np.frombuffer(encoded, dtype) for encoded in chunk["words"].to_pylist()]


def _search_partition(
    batches: Iterator[pa.RecordBatch], index: _BenchmarkIndex, search: LeakSearchConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "words"):
        texts = _decode_word_ids(chunk, index.terms)
        leaks = []
        for row, start, segment, cosine in _find_candidates(texts, index, search):
            context_size = _context_word_count(segment)
            context = texts[row][
                max(start - context_size, 0) : start
                + 2 * search.passage_words
                + context_size
            ]
            if evidence := _verify_candidate(segment, context.tolist(), search):
                leaks.append((row, segment.item_id, cosine, *evidence))
        if leaks:
            rows, item_ids, cosines, lcs_shares, answer_flags = zip(*leaks)
            yield pa.record_batch(
                {
                    "row": chunk["row"].take(pa.array(rows)),
                    "item_id": pa.array(item_ids, pa.int64()),
                    "cosine": pa.array(cosines),
                    "lcs_share": pa.array(lcs_shares),
                    "has_answer": pa.array(answer_flags),
                }
            )


def _context_word_count(segment: ItemSegment) -> int:
    """Return the number of context words to check on each side of a two-passage window."""
    return len(segment.words) + len(segment.answer)


def _find_candidates(
    texts: list[np.ndarray], index: _BenchmarkIndex, search: LeakSearchConfig
) -> Iterator[tuple[int, int, ItemSegment, float]]:
    """Yield (text index, word offset, segment, cosine) per similarity or fingerprint match."""
    passages, passage_counts = index.terms.passages(
        texts, search.passage_words, index.weights
    )
    text_idx, passage_idx = group_positions(passage_counts)
    window_vectors = passages.times(index.basis)
    window_vectors[:-1] += window_vectors[1:] * (passage_idx[1:, None] > 0)
    window_norms = np.linalg.norm(window_vectors, axis=1)
    matches = _find_fingerprint_matches(texts, passage_counts, index, search)
    for batch_start in range(0, len(index.part_vectors), _SEGMENTS_PER_BATCH):
        segment_vectors = index.part_vectors[
            batch_start : batch_start + _SEGMENTS_PER_BATCH
        ]
        dot_products = window_vectors @ segment_vectors.T
        segment_norms = np.linalg.norm(segment_vectors, axis=1)
        similar_pairs = np.flatnonzero(
            dot_products > search.min_projection * segment_norms**2
        )
        batch_slice = slice(
            *np.searchsorted(
                matches[0], [batch_start, batch_start + len(segment_vectors)]
            )
        )
        fingerprint_pairs = (
            matches[1][batch_slice] * len(segment_vectors)
            + matches[0][batch_slice]
            - batch_start
        )
        pairs = np.union1d(similar_pairs, fingerprint_pairs)
        window_ids, segment_ids = np.divmod(pairs, len(segment_vectors))
        norm_products = segment_norms[segment_ids] * window_norms[window_ids]
        cosines = (
            dot_products[window_ids, segment_ids]
            / np.where(norm_products > 0, norm_products, 1)
        ).clip(0, 1)
        keep_mask = (cosines >= search.min_cosine) | np.isin(pairs, fingerprint_pairs)
        for window_id, segment_id, cosine in zip(
            window_ids[keep_mask], segment_ids[keep_mask], cosines[keep_mask].tolist()
        ):
            start = passage_idx[window_id] * search.passage_words
            yield text_idx[window_id], start, index.terms.parts[
                batch_start + segment_id
            ], cosine


def _find_fingerprint_matches(
    texts: list[np.ndarray],
    passage_counts: np.ndarray,
    index: _BenchmarkIndex,
    search: LeakSearchConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted segment IDs and the windows whose context has a matching fingerprint."""
    text_offsets = group_offsets(np.array([len(text) for text in texts]))
    passage_offsets = group_offsets(passage_counts)
    context_sizes = np.array(
        [_context_word_count(segment) for segment in index.terms.parts]
    )
    pairs = []
    for segment_ids, positions in index.traces.find(np.concatenate(texts)):
        text_idx = np.searchsorted(text_offsets, positions, side="right") - 1
        word_offsets = positions - text_offsets[text_idx]
        context_size = context_sizes[segment_ids]
        first_window = np.maximum(
            (word_offsets - context_size) // search.passage_words - 1, 0
        )
        last_window = np.minimum(
            (word_offsets + context_size) // search.passage_words,
            passage_counts[text_idx] - 1,
        )
        match_idx, window_offsets = group_positions(last_window - first_window + 1)
        pairs.append(
            np.unique(
                (segment_ids << 32 | passage_offsets[text_idx] + first_window)[
                    match_idx
                ]
                + window_offsets
            )
        )
    return np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)


def _verify_candidate(
    segment: ItemSegment, words: list[int], search: LeakSearchConfig
) -> tuple[float, bool] | None:
    """Return (best LCS share, whether the answer is nearby) for a leak, otherwise None.

    LCS is measured over spans twice the segment's length, since common words would match by chance
    in longer text.
    """
    segment_length = len(segment.words)
    lcs_upper_bound = lcs_length(segment.quotable, words)
    if (
        lcs_upper_bound / segment_length < search.paraphrase_share
        and lcs_upper_bound < search.excerpt_words
    ):
        return None
    has_answer = tuple(segment.answer) in _ngram_set(words, len(segment.answer))
    shared_ngrams = _ngram_set(words, search.excerpt_words) & _ngram_set(
        segment.quotable, search.excerpt_words
    )
    threshold = search.paraphrase_share if has_answer else search.copy_share
    lcs_share = _max_lcs_share(segment.words, words, step=(segment_length + 1) // 2)
    if lcs_share < threshold <= lcs_upper_bound / segment_length:
        lcs_share = _max_lcs_share(segment.words, words, step=1)
    return (lcs_share, has_answer) if shared_ngrams or lcs_share >= threshold else None


def _max_lcs_share(pattern: list[int], words: list[int], step: int) -> float:
    length = len(pattern)
    starts = range(0, max(len(words) - length, 1), step)
    return (
        max(lcs_length(pattern, words[start : start + 2 * length]) for start in starts)
        / length
    )


def _ngram_set(words: list[int], length: int) -> set[tuple[int, ...]]:
    return {
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    }
