"""Find candidate positions of leaked benchmark segments in encoded texts, with no false negatives.

A leak contains a contiguous excerpt, a segment's answer, or most of a segment's words. Excerpts and
long answers are looked up by n-gram hash. The rest use prefix filtering: a span missing at most
``d`` of a segment's words contains ``t`` of any ``d + t`` of them, so only the segment's rarest
words need to be counted.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from civicflow.llm.benchmark_terms import ItemSegment
from civicflow.llm.words import (
    HASH_MULTIPLIER,
    group_offsets,
    group_positions,
    mix64,
    group_indices,
)

_MAX_HITS_PER_BATCH = 1 << 19
_LOW_32_BITS_MASK = 0xFFFFFFFF

# Higher values cost more counting and give fewer false positives, but find the same leaks.
_RARE_WORDS = 5

# Segment IDs and their match positions in the concatenated texts.
FingerprintMatches = tuple[np.ndarray, np.ndarray]


class _Runs(NamedTuple):
    """An inverted index of ``length``-word n-grams.

    Hash ``i`` maps to the segment IDs in ``parts[bounds[i] : bounds[i + 1]]``.
    """

    length: int
    hashes: pd.Index
    bounds: np.ndarray
    parts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[list[int]], length: int) -> "_Runs":
        segment_ids = group_indices(np.array([len(text) for text in texts]))
        hashes = _hash_ngrams(np.fromiter(chain.from_iterable(texts), np.int64), length)
        starts = np.flatnonzero(segment_ids[: len(hashes)] == segment_ids[length - 1 :])
        starts = starts[np.argsort(hashes[starts])]
        unique_hashes, counts = np.unique(hashes[starts], return_counts=True)
        return cls(
            length, pd.Index(unique_hashes), group_offsets(counts), segment_ids[starts]
        )

    def find(self, word_ids: np.ndarray) -> Iterator[FingerprintMatches]:
        hash_idx = self.hashes.get_indexer(_hash_ngrams(word_ids, self.length))
        positions = np.flatnonzero(hash_idx >= 0)
        posting_starts = self.bounds[hash_idx[positions]]
        counts = self.bounds[hash_idx[positions] + 1] - posting_starts
        for batch in _iter_batch_slices(counts):
            hit_idx, offsets = group_positions(counts[batch])
            yield self.parts[posting_starts[batch][hit_idx] + offsets], positions[
                batch
            ][hit_idx]


@dataclass(frozen=True)
class LeakTraces:
    """Segment fingerprints: n-gram indexes (``runs``), concatenated ``words`` and segment ``sizes``.

    A leak with no n-gram match is missing at most ``spare`` of its segment's words, so it contains
    ``wanted`` of the rarest ``spare + wanted`` within a span of twice the segment's length.
    """

    runs: list[_Runs]
    words: np.ndarray
    sizes: np.ndarray
    spare: np.ndarray
    wanted: np.ndarray

    @classmethod
    def of(
        cls,
        segments: Sequence[ItemSegment],
        copy_share: float,
        paraphrase_share: float,
        excerpt_words: int,
        answer_words: int,
    ) -> "LeakTraces":
        """Build the fingerprint index for the given segments.

        Answers shorter than ``answer_words`` words are too common to look up, so paraphrases of
        those segments are found by counting words, as copies are.
        """
        ngram_indexes = [
            _Runs.of([segment.quotable for segment in segments], excerpt_words),
            _Runs.of(
                [segment.answer[:answer_words] for segment in segments], answer_words
            ),
        ]
        sizes = np.array([len(segment.words) for segment in segments])
        has_indexed_answer = np.array(
            [len(segment.answer) >= answer_words for segment in segments]
        )
        min_shares = np.where(
            has_indexed_answer, copy_share, min(copy_share, paraphrase_share)
        )
        min_matches = (
            np.ceil(np.round(min_shares * sizes, 9)).astype(np.int64).clip(1, sizes)
        )
        min_rare_matches = np.minimum(
            min_matches, np.maximum(min_matches // 4, _RARE_WORDS)
        )
        words = np.concatenate([segment.words for segment in segments])
        return cls(ngram_indexes, words, sizes, sizes - min_matches, min_rare_matches)

    def find(self, word_ids: np.ndarray) -> Iterator[FingerprintMatches]:
        """Yield at least one match within every leak, possibly with false positives."""
        for ngram_index in self.runs:
            yield from ngram_index.find(word_ids)
        yield from self._crowded(word_ids)

    def _crowded(self, word_ids: np.ndarray) -> Iterator[FingerprintMatches]:
        """Yield the end positions of spans that contain enough of a segment's rarest words."""
        counts = np.bincount(word_ids, minlength=self.words.max() + 1)
        postings = np.argsort(word_ids, kind="stable")
        posting_starts = group_offsets(counts)
        segment_ids, rare_words, max_counts = self._rarest(counts)
        for batch in _iter_batch_slices(np.bincount(segment_ids, counts[rare_words])):
            start, stop = np.searchsorted(segment_ids, [batch.start, batch.stop])
            hit_idx, offsets = group_positions(counts[rare_words[start:stop]])
            hit_segments, hit_words, hit_max_counts = (
                column[start:stop][hit_idx]
                for column in (segment_ids, rare_words, max_counts)
            )
            posting_idx = posting_starts[hit_words] + offsets
            positions = postings[posting_idx]
            # A hit expires when it leaves the span or its word recurs as often as in the segment.
            ends = positions + 2 * self.sizes[hit_segments]
            recurring = np.flatnonzero(offsets + hit_max_counts < counts[hit_words])
            ends[recurring] = np.minimum(
                ends[recurring],
                postings[posting_idx[recurring] + hit_max_counts[recurring]],
            )
            start_keys = np.sort(hit_segments << 32 | positions)
            end_keys = np.sort(hit_segments << 32 | ends)
            active_counts = np.arange(1, len(start_keys) + 1) - np.searchsorted(
                end_keys, start_keys, side="right"
            )
            match_keys = start_keys[active_counts >= self.wanted[start_keys >> 32]]
            yield match_keys >> 32, match_keys & _LOW_32_BITS_MASK

    def _rarest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return segment IDs, word IDs and multiplicities of the rarest words, sorted by segment."""
        words_by_frequency = np.argsort(counts)
        segment_ids, positions = group_positions(self.sizes)
        ranked_keys = np.sort(
            segment_ids << 32 | np.argsort(words_by_frequency)[self.words]
        )
        rare_keys = ranked_keys[positions < (self.spare + self.wanted)[segment_ids]]
        unique_keys, multiplicities = np.unique(rare_keys, return_counts=True)
        return (
            unique_keys >> 32,
            words_by_frequency[unique_keys & _LOW_32_BITS_MASK],
            multiplicities,
        )


def _hash_ngrams(word_ids: np.ndarray, length: int) -> np.ndarray:
    word_hashes = mix64(word_ids.astype(np.uint64))
    num_ngrams = max(len(word_hashes) - length + 1, 0)
    hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, length):
        hashes *= HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + num_ngrams]
    return hashes


def _iter_batch_slices(hit_counts: np.ndarray) -> Iterator[slice]:
    """Batch whole groups by their hit counts to keep intermediate arrays small."""
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(hit_counts) // _MAX_HITS_PER_BATCH)) + 1
    )
    return (
        slice(start, end) for start, end in pairwise([0, *boundaries, len(hit_counts)])
    )
