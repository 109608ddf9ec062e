"""Words as 64-bit hashes, found for many texts at a time inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 19
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Every row counts for some bytes, so that the rows of a chunk can be numbered in a few bits.
_ROW_BITS = 10
_ROW_BYTES = 2 * CHUNK_BYTES >> _ROW_BITS
_VECTOR_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_NON_SPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC_TABLE = bytes(
    byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)
)


class TokenizedTexts(NamedTuple):
    """The words of some texts, in order. Text ``i`` has those from ``bounds[i]`` to the next.

    ``sizes`` counts each word's bytes, and ``heads`` holds the first eight of them.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray
    heads: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """How many words each text has."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The number of each word's text."""
        return group_indices(self.counts)

    def stems(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The words of more than ``size`` bytes, at most eight, and a hash of those bytes."""
        longer = np.flatnonzero(self.sizes > size)
        return longer, mix64(self.heads[longer] & _LOW_BYTE_MASKS[size])


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows of about ``size`` bytes, to keep work arrays small."""
    for batch in batches:
        if batch.num_rows:
            sizes = (
                pc.binary_length(batch[column]).to_numpy().astype(np.int64) + _ROW_BYTES
            )
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // size)) + 1
            for start, end in pairwise([0, *cuts, batch.num_rows]):
                yield batch.slice(start, end - start)
    # The worker process outlives its task, and should not hold on to the task's buffers.
    pa.default_memory_pool().release_unused()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Each text's bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Words as written: whatever stands between ASCII white space."""
    data, edges = _concat_texts(texts)
    return _words(data, edges, np.frombuffer(data.translate(_NON_SPACE_TABLE), bool))


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Words without case and punctuation."""
    data, edges = _concat_texts(pc.utf8_lower(texts))
    inside = np.frombuffer(data.translate(_ALPHANUMERIC_TABLE), bool).copy()
    raw = np.frombuffer(data, np.uint8)
    # Punctuation beyond ASCII: U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F.
    short = np.flatnonzero(raw == 0xC2)
    long = np.flatnonzero(raw | 1 == 0xE3)
    long = long[raw[long + 1] == 0x80]
    inside[np.concatenate([short, short + 1, long, long + 1, long + 2])] = False
    return _words(data, edges, inside)


def hash_word_ngrams(
    words: TokenizedTexts, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of ``length`` words within one text starts, and its hash."""
    count = max(len(words.hashes) - length + 1, 0)
    hashes = words.hashes[:count].copy()
    for step in range(1, length):
        hashes *= HASH_MULTIPLIER
        hashes += words.hashes[step : step + count]
    owners = words.owners
    starts = np.flatnonzero(owners[:count] == owners[length - 1 :])
    return starts, mix64(hashes[starts])


def count_hashes(
    owners: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct hash of each text of a chunk, as a `short_hash`: owner, hash and count."""
    shift = 63 - _ROW_BITS
    pairs, counts = np.unique(owners << shift | short_hash(hashes), return_counts=True)
    return pairs >> shift, pairs & (1 << shift) - 1, counts


def short_hash(hashes: np.ndarray) -> np.ndarray:
    """The upper 53 bits of hashes, as signed numbers."""
    return (hashes >> np.uint64(_ROW_BITS + 1)).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, by the SplitMix64 finaliser."""
    mixed = values.view(np.uint64) + HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def group_indices(counts: np.ndarray) -> np.ndarray:
    """For groups of these sizes laid end to end, the group of each member."""
    return np.repeat(np.arange(len(counts)), counts)


def group_offsets(counts: np.ndarray) -> np.ndarray:
    """For groups of these sizes laid end to end, where each starts and the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_positions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes laid end to end, each member's group and its place in it."""
    owners = group_indices(counts)
    return owners, np.arange(len(owners)) - group_offsets(counts)[owners]


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """The eight bytes from each position as one number, without a copy."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def _concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    edges = group_offsets(pc.binary_length(texts).to_numpy() + 1)
    return b" ".join([b"", *to_utf8_bytes(texts), b" " * 8]), edges


def _words(data: bytes, edges: np.ndarray, inside: np.ndarray) -> TokenizedTexts:
    changes = np.flatnonzero(inside[1:] != inside[:-1])
    starts = changes[::2] + 1
    sizes = changes[1::2] - changes[::2]
    eights = sliding_uint64_view(data)
    heads = eights[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    hashes = mix64(heads + sizes.view(np.uint64) * HASH_MULTIPLIER)
    longer = np.flatnonzero(sizes > 8)
    for done in range(8, _VECTOR_BYTES, 8):
        rest = sizes[longer] - done
        more = eights[starts[longer] + done] & _LOW_BYTE_MASKS[np.minimum(rest, 8)]
        hashes[longer] = mix64(hashes[longer] ^ more)
        longer = longer[rest > 8]
    for word in longer:
        hashes[word] = xxhash.xxh3_64_intdigest(
            data[starts[word] : starts[word] + sizes[word]]
        )
    return TokenizedTexts(hashes, np.searchsorted(starts, edges), sizes, heads)
