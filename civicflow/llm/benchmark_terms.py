"""Build a vocabulary from a block of benchmark items, and vectorize text passages with it."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Row

from civicflow.llm.latent import SparseRows
from civicflow.llm.words import group_offsets, tokenize_normalized


class ItemSegment(NamedTuple):
    """A segment of a benchmark item, with the tokens that indicate its answer has leaked.

    ``quotable`` extends into the next segment, far enough to cover any excerpt that starts here.
    """

    item_id: int | None
    words: list[int]
    answer: list[int]
    quotable: list[int]


@dataclass(frozen=True)
class BenchmarkTerms:
    """The items' unigrams (``words``, with IDs from 1), bigrams (``pairs``) and segments (``parts``).

    Only these unigrams and bigrams can make a passage similar to an item, so they form the
    vocabulary. Out-of-vocabulary words have ID 0. Terms share feature columns if there are more of
    them than ``width``.
    """

    words: pd.Index
    pairs: pd.Index
    parts: list[ItemSegment]
    width: int

    @classmethod
    def of(
        cls,
        items: Sequence[Row],
        part_words: int,
        min_words: int,
        max_width: int,
        excerpt_words: int,
    ) -> "BenchmarkTerms":
        """Index rows of ``item_id``, ``text`` and ``answer``, splitting each text into even segments.

        If an item has no answer, the last ``min_words`` words of each segment are used instead.
        """
        fields = [field for item in items for field in (item.text, item.answer)]
        tokens = tokenize_normalized(pa.array(fields, pa.string()))
        codes, unigrams = pd.factorize(tokens.hashes)
        encoded_fields = np.split(codes + 1, tokens.bounds[1:-1])
        segments = []
        for item, text, answer in zip(items, encoded_fields[::2], encoded_fields[1::2]):
            if len(text) >= min_words:
                start = 0
                for segment in np.array_split(text, math.ceil(len(text) / part_words)):
                    answer_ids = answer.tolist() or segment[-min_words:].tolist()
                    excerpt_span = text[
                        start : start + len(segment) + excerpt_words - 1
                    ]
                    segments.append(
                        ItemSegment(
                            item.item_id,
                            segment.tolist(),
                            answer_ids,
                            excerpt_span.tolist(),
                        )
                    )
                    start += len(segment)
        bigrams = {
            a << 32 | b
            for segment in segments
            for a, b in zip(segment.words, segment.words[1:])
        }
        width = min(len(unigrams) + len(bigrams), max_width)
        return cls(
            pd.Index(unigrams),
            pd.Index(sorted(bigrams), dtype=np.int64),
            segments,
            width,
        )

    @property
    def number_type(self) -> np.dtype:
        """The smallest dtype that can hold a token ID."""
        return np.min_scalar_type(len(self.words))

    def numbered(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode each text as an array of token IDs."""
        tokens = tokenize_normalized(texts)
        token_ids = (self.words.get_indexer(tokens.hashes) + 1).astype(self.number_type)
        return np.split(token_ids, tokens.bounds[1:-1])

    def passages(
        self, texts: Sequence[Sequence[int]], passage_words: int, weights: np.ndarray
    ) -> tuple[SparseRows, np.ndarray]:
        """Vectorize encoded texts into one sparse row per ``passage_words`` words.

        Returns the rows and the number of passages in each text. Each entry is its column's weight
        times the sublinear term frequency in the passage, ``1 + log(count)``.
        """
        text_lengths = np.array([len(text) for text in texts])
        passage_counts = -(-text_lengths // passage_words)
        token_ids = np.concatenate(texts)
        vocab_positions = np.flatnonzero(token_ids)
        vocab_ids = token_ids[vocab_positions].astype(np.int64)
        text_starts = group_offsets(text_lengths)
        row_starts = group_offsets(passage_counts)
        text_indices = np.repeat(
            np.arange(len(texts)),
            np.diff(np.searchsorted(vocab_positions, text_starts)),
        )
        rows = (
            row_starts[text_indices]
            + (vocab_positions - text_starts[text_indices]) // passage_words
        )
        bigram_starts = np.flatnonzero(np.diff(vocab_positions + text_indices) == 1)
        bigram_ids = self.pairs.get_indexer(
            vocab_ids[bigram_starts] << 32 | vocab_ids[bigram_starts + 1]
        )
        rows = np.concatenate([rows, rows[bigram_starts[bigram_ids >= 0]]])
        columns = (
            np.concatenate(
                [vocab_ids - 1, bigram_ids[bigram_ids >= 0] + len(self.words)]
            )
            % self.width
        )
        packed_coords, counts = np.unique(
            (rows << 32 | columns)[weights[columns] > 0], return_counts=True
        )
        columns = packed_coords & 0xFFFFFFFF
        values = weights[columns] * (1 + np.log(counts, dtype=np.float32))
        return (
            SparseRows(packed_coords >> 32, columns, values, int(row_starts[-1])),
            passage_counts,
        )
