"""Encode texts as their n-best SentencePiece segmentations, and decode ids back into text.

Every segmentation splits between two characters that are never adjacent within a piece. A text's
lattice is therefore a chain of small lattices, here called words. The forward Viterbi pass runs
once per distinct word in a chunk of texts. The n-best paths through a chain can differ from the
best path only in the n - 1 words with the smallest margin over their second-best path, so the
backward A* search visits only those, and the result is exact for a text of any length.
"""

import functools
import itertools
from collections.abc import Callable, Iterator
from operator import eq, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    posexplode,
    size,
    struct,
    transform,
)

from civicflow.llm.corpus import select_texts
from civicflow.llm.lattice import Lattice
from civicflow.llm.piece_model import SentencePieceModel, code_points
from civicflow.llm.words import group_offsets, iter_chunks

# Larger chunks have more repeated words, each of which is segmented only once.
_CHUNK_BYTES = 2 << 20
_DECODE_BATCH_ROWS = 256
_IDS_TYPE = pa.list_(pa.int32())
_EDIT_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("ids", _IDS_TYPE)])
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct([("score", pa.float64()), ("edits", pa.list_(_EDIT_TYPE))])
)
_ENCODED_SCHEMA = (
    "doc_id long, ids array<int>, n_tokens long, score double, round_trip boolean, alternatives "
    "array<struct<score: double, edits: array<struct<start: int, end: int, ids: array<int>>>>>"
)


def encode_pieces(
    docs: DataFrame, model: SentencePieceModel, n_best: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, best token ``ids``, their ``score``, and ``alternatives``.

    Alternatives are the next ``n_best - 1`` segmentations, or as many as exist, best first. To save
    space, each is stored as a list of edits that replace ``ids[start:end]``;
    `explode_segmentations` expands them. Ties are broken deterministically. ``n_tokens`` is the
    length of ``ids``, and ``round_trip`` is whether they decode to exactly the input text.

    A null or empty text has no ids, score 0 and no alternatives. Null and duplicate document ids
    pass through unchanged, and other columns are ignored. No shuffle is needed.
    """
    if n_best < 1:
        raise ValueError("n_best must be 1 or more")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _encode_chunk(chunk, model, n_best)
            for chunk in iter_chunks(batches, size=_CHUNK_BYTES)
        )

    return select_texts(docs).mapInArrow(encode, _ENCODED_SCHEMA)


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Return one row per `encode_pieces` segmentation: ``doc_id``, ``rank``, ``score``, ``ids``."""
    best_ids = col("ids")
    edits = col("choice.edits")

    def slice_best_ids(start: Column, end: Column) -> Column:
        return F.slice(best_ids, start + 1, end - start)

    def get_edit_end(index: Column) -> Column:
        return coalesce(get(edits, index)["end"], lit(0))

    edited_segments = transform(
        edits,
        lambda edit, i: concat(
            slice_best_ids(get_edit_end(i - 1), edit["start"]), edit["ids"]
        ),
    )
    ids = concat(
        flatten(edited_segments),
        slice_best_ids(get_edit_end(size(edits) - 1), size(best_ids)),
    )
    segmentations = concat(
        array(struct("score", array().alias("edits"))), "alternatives"
    )
    return encoded.select(
        "doc_id", "ids", posexplode(segmentations).alias("at", "choice")
    ).select("doc_id", (col("at") + 1).alias("rank"), "choice.score", ids.alias("ids"))


def decode_pieces(ids: Column, model: SentencePieceModel) -> Column:
    """Decode an array of token ids into text, returning null for null input.

    Decoding is lossless with byte fallback and no normalisation. Control ids produce no output,
    null and out-of-range ids are treated as unknown, and invalid UTF-8 bytes become U+FFFD.
    """

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        batch_starts = range(0, len(id_lists), _DECODE_BATCH_ROWS)
        texts = (
            text
            for start in batch_starts
            for text in model.decode(id_lists.slice(start, _DECODE_BATCH_ROWS))
        )
        return pa.array(texts, pa.string())

    return decode(ids)


def _encode_chunk(
    chunk: pa.RecordBatch, model: SentencePieceModel, n_best: int
) -> pa.RecordBatch:
    texts = chunk["text"].to_pylist()
    lattice, words, text_offsets = _build_word_lattice(
        [model.normalized(text) for text in texts], model
    )
    best_ids, word_offsets = lattice.best_ids()
    ids_per_word = pa.ListArray.from_arrays(
        word_offsets.astype(np.int32), best_ids
    ).take(words)
    offsets = ids_per_word.offsets.to_numpy()
    scores = lattice.scores
    margins = lattice.margins
    ids = pa.ListArray.from_arrays(offsets[text_offsets], ids_per_word.values)
    get_alternative_paths = functools.cache(
        lambda word: list(itertools.islice(lattice.best_paths(word), 1, n_best))
    )
    text_scores, alternatives = [], []
    for start, end in itertools.pairwise(text_offsets):
        text_words = words[start:end]
        token_offsets = offsets[start : end + 1] - offsets[start]
        text_scores.append(scores[text_words].sum())
        candidates = _find_n_best_alternatives(
            text_words,
            margins[text_words],
            token_offsets,
            get_alternative_paths,
            n_best,
        )
        alternatives.append(
            [(text_scores[-1] - loss, edits) for loss, edits in candidates]
        )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "ids": ids,
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "score": pa.array(text_scores, pa.float64()),
            "round_trip": list(map(eq, model.decode(ids), texts)),
            "alternatives": pa.array(alternatives, _ALTERNATIVES_TYPE),
        }
    )


def _build_word_lattice(
    texts: list[str], model: SentencePieceModel
) -> tuple[Lattice, np.ndarray, np.ndarray]:
    """Return the lattice of distinct words, each word's index in it, and per-text word offsets."""
    codes = code_points("".join(texts))
    text_boundaries = group_offsets([len(text) for text in texts])
    is_boundary = np.ones(len(codes) + 1, bool)
    is_boundary[1:-1] = ~model.may_join(codes)
    is_boundary[text_boundaries] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries * codes.itemsize), pa.py_buffer(codes)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ).dictionary_encode()
    _, offsets, content = words.dictionary.buffers()
    lengths = (
        np.diff(np.frombuffer(offsets, np.int64, len(words.dictionary) + 1))
        // codes.itemsize
    )
    word_codes = np.frombuffer(content or b"", codes.dtype, lengths.sum())
    return (
        Lattice(model, word_codes, lengths),
        words.indices.to_numpy(),
        np.searchsorted(boundaries, text_boundaries),
    )


def _find_n_best_alternatives(
    words: np.ndarray,
    margins: np.ndarray,
    token_offsets: np.ndarray,
    get_alternative_paths: Callable[[int], list[tuple[float, list[int]]]],
    n_best: int,
) -> list[tuple[float, list[tuple]]]:
    """Return the score loss and edits for a text's segmentations ranked 2 to ``n_best``."""
    candidates = [(0.0, [])]
    for position in sorted(np.argsort(margins, kind="stable")[: n_best - 1].tolist()):
        start, end = token_offsets[position : position + 2].tolist()
        candidates += [
            (loss + path_loss, [*edits, (start, end, ids)])
            for path_loss, ids in get_alternative_paths(int(words[position]))
            for loss, edits in candidates
        ]
        candidates = sorted(candidates, key=itemgetter(0))[:n_best]
    return candidates[1:]
