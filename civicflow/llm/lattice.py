"""Subword segmentation lattices with Viterbi decoding and n-best search."""

import heapq
import itertools
from collections.abc import Iterator

import numpy as np

from civicflow.llm.piece_model import SentencePieceModel
from civicflow.llm.words import group_offsets

_END_OF_WORD = -1


class Lattice:
    """A lattice over concatenated words, each followed by an end-of-word sentinel.

    The Viterbi forward pass runs on construction. ``edges[length - 1, position]`` is the ID of the
    piece of that length ending at that position, or -1. ``best`` is the highest score from the
    start of the word to each position.
    """

    def __init__(
        self, model: SentencePieceModel, codes: np.ndarray, word_lengths: np.ndarray
    ) -> None:
        self.model = model
        self.codes = np.insert(codes, np.cumsum(word_lengths), _END_OF_WORD)
        self.starts = group_offsets(word_lengths + 1)[:-1]
        self.ends = self.starts + word_lengths
        self.edges = self._find_edges()
        self.best = np.zeros(len(self.codes))
        self._second = np.full(len(self.codes), -np.inf)
        self._last_length = np.zeros(len(self.codes), np.int32)
        self._forward(word_lengths)

    @property
    def scores(self) -> np.ndarray:
        """The score of each word's best path."""
        return self.best[self.ends]

    @property
    def margins(self) -> np.ndarray:
        """The score gap between each word's two best paths, or infinity if it has only one."""
        return self.scores - self._second[self.ends]

    def best_ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated piece IDs of all best paths and each word's offsets into them."""
        best_pieces = np.full(len(self.codes), -1, np.int32)
        positions = self.ends
        while len(positions := positions[self._last_length[positions] > 0]):
            best_pieces[positions] = self.edges[
                self._last_length[positions] - 1, positions
            ]
            positions = positions - self._last_length[positions]
        unknown_idx = np.flatnonzero(best_pieces == self.model.unknown_id)
        fallbacks = [
            self.model.fallback(code) for code in self.codes[unknown_idx - 1].tolist()
        ]
        counts = (best_pieces >= 0).astype(np.int64)
        counts[unknown_idx] = [len(ids) for ids in fallbacks]
        ids = np.repeat(best_pieces, counts)
        ids[ids == self.model.unknown_id] = list(
            itertools.chain.from_iterable(fallbacks)
        )
        return ids, np.append(group_offsets(counts)[self.starts], len(ids))

    def best_paths(self, word_idx: int) -> Iterator[tuple[float, list[int]]]:
        """Yield all paths through a word, best first, each with its score gap to the best path.

        A* searches backwards from the end of the word. The forward scores are an exact heuristic,
        so every expansion leads towards the next result. Ties go to the path closest to the start,
        which avoids exploring equal-loss paths breadth-first.
        """
        tie_breaker = itertools.count()
        start = self.starts[word_idx]
        queue = [(0.0, int(self.ends[word_idx]), next(tie_breaker), None)]
        while queue:
            loss, position, _, suffix = heapq.heappop(queue)
            if position == start:
                ids = []
                while suffix:
                    step_ids, suffix = suffix
                    ids += step_ids
                yield loss, ids
                continue
            for length, piece in enumerate(self.edges[:, position].tolist(), 1):
                if piece >= 0:
                    piece_start, step_ids = position - length, [piece]
                    if piece == self.model.unknown_id:
                        step_ids = self.model.fallback(self.codes[piece_start])
                    step_loss = self.best[position] - (
                        self.best[piece_start] + self.model.scores[piece]
                    )
                    heapq.heappush(
                        queue,
                        (
                            loss + step_loss,
                            piece_start,
                            next(tie_breaker),
                            (step_ids, suffix),
                        ),
                    )

    def _find_edges(self) -> np.ndarray:
        """Build the edge table by traversing the trie from all positions at once."""
        positions = np.flatnonzero(self.codes != _END_OF_WORD)
        nodes, levels = np.zeros_like(positions), []
        while len(positions) or not levels:
            level = np.full(len(self.codes), -1, np.int32)
            nodes = self.model.children(nodes, self.codes[positions])
            pieces = self.model.node_ids[nodes]
            if not levels:
                pieces[pieces < 0] = self.model.unknown_id
            level[positions + 1] = pieces
            levels.append(level)
            can_extend = (nodes > 0) & (self.codes[positions + 1] != _END_OF_WORD)
            positions = positions[can_extend] + 1
            nodes = nodes[can_extend]
        return np.array(levels)

    def _forward(self, word_lengths: np.ndarray) -> None:
        """Run the Viterbi forward pass on all words, tracking the top two scores per position."""
        sorted_starts = self.starts[np.argsort(-word_lengths, kind="stable")]
        for prefix_length, num_words in enumerate(
            len(word_lengths) - np.cumsum(np.bincount(word_lengths))[:-1], 1
        ):
            positions = sorted_starts[:num_words] + prefix_length
            # Break ties in favour of the longest final piece, to match the backward search.
            piece_lengths = np.arange(min(prefix_length, len(self.edges)), 0, -1)[
                :, None
            ]
            piece_scores = self.model.scores[self.edges[piece_lengths - 1, positions]]
            path_scores = self.best[positions - piece_lengths] + piece_scores
            best_idx = path_scores.argmax(axis=0), np.arange(num_words)
            self._last_length[positions] = last_length = piece_lengths[best_idx[0], 0]
            self.best[positions] = path_scores[best_idx]
            path_scores[best_idx] = (
                self._second[positions - last_length] + piece_scores[best_idx]
            )
            self._second[positions] = path_scores.max(axis=0)
