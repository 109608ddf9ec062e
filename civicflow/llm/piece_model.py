"""Load a SentencePiece model file into a trie of scored pieces."""

import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as proto

from civicflow.llm.words import group_offsets

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"

_CODE_BITS = 21
_PAIR_CLASSES = 1024

# SentencePiece scores an out-of-vocabulary character this far below the rarest piece.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class SentencePieceModel:
    """A vocabulary with ``scores`` and ``surfaces`` by id, and a final -infinity score for id -1.

    Trie node ``n`` is reached via ``branches[n - 1]``, which packs a parent node and a code point.
    ``node_ids[n]`` is its piece id, or -1 if it is only a prefix. Pieces are stored with real
    spaces, so a literal `SPACE_MARK` in the input uses byte fallback instead of becoming a space.
    """

    scores: np.ndarray
    surfaces: pa.Array
    branches: pd.Index
    node_ids: np.ndarray
    joined_pairs: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    prefix: str
    normalizer: SentencePieceProcessor | None

    def normalized(self, text: str) -> str:
        """Apply the model's normalisation and dummy prefix to the text."""
        if self.normalizer is not None:
            return self.normalizer.normalize(text).replace(SPACE_MARK, " ")
        return text and self.prefix + text

    def children(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return each node's child for the given code point, or 0 (the root) if there is none."""
        return self.branches.get_indexer(nodes << _CODE_BITS | codes) + 1

    def may_join(self, codes: np.ndarray) -> np.ndarray:
        """Return a mask over adjacent code point pairs, false only if no piece contains the pair."""
        return self.joined_pairs[_pair_classes(codes)]

    def fallback(self, code: int) -> list[int]:
        """Return the fallback ids for an out-of-vocabulary character."""
        if not len(self.byte_ids):
            return [self.unknown_id]
        return self.byte_ids[list(chr(code).encode())].tolist()

    def decode(self, id_lists: pa.Array) -> list[str | None]:
        """Decode each list of ids into text."""
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id
        )
        offsets = group_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        surface_lists = pa.LargeListArray.from_arrays(
            offsets, self.surfaces.take(valid_ids), mask=id_lists.is_null()
        )
        return [
            (
                None
                if raw is None
                else raw.decode(errors="replace").removeprefix(self.prefix)
            )
            for raw in pc.binary_join(surface_lists, b"").to_pylist()
        ]


def load_piece_model(path: str | None = None) -> SentencePieceModel:
    """Load a model file, defaulting to `DEFAULT_MODEL` in ``$TOKENIZER_DIR``.

    A unigram model's scores are already log probabilities. A BPE model only ranks its pieces, so
    probabilities are derived from the ranks using Zipf's law. The resulting best segmentation
    decodes to the same text as the one produced by BPE merges, but may use different pieces.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
    ) as file:
        content = file.read()
    model = proto.ModelProto.FromString(content)
    piece_type = proto.ModelProto.SentencePiece
    piece_texts = {}
    byte_ids = {}
    surfaces = [b""] * len(model.pieces)
    for piece_id, piece in enumerate(model.pieces):
        if piece.type in (piece_type.NORMAL, piece_type.USER_DEFINED):
            piece_texts[piece_id] = piece.piece.replace(SPACE_MARK, " ")
            surfaces[piece_id] = piece_texts[piece_id].encode()
        elif piece.type == piece_type.BYTE:
            surfaces[piece_id] = bytes.fromhex(piece.piece[3:5])
            byte_ids[surfaces[piece_id]] = piece_id
        elif piece.type == piece_type.UNKNOWN:
            unknown_id, surfaces[piece_id] = (
                piece_id,
                model.trainer_spec.unk_surface.encode(),
            )
    piece_scores = np.array([model.pieces[piece_id].score for piece_id in piece_texts])
    if model.trainer_spec.model_type != proto.TrainerSpec.UNIGRAM:
        ranks = 1 + np.argsort(np.argsort(-piece_scores, kind="stable"))
        piece_scores = -np.log(ranks * (1 / ranks).sum())
    scores = np.full(len(surfaces) + 1, -np.inf)
    scores[list(piece_texts)], scores[unknown_id] = (
        piece_scores,
        piece_scores.min() - _UNKNOWN_PENALTY,
    )
    normalizer_spec = model.normalizer_spec
    needs_normalizer = (
        normalizer_spec.precompiled_charsmap or normalizer_spec.remove_extra_whitespaces
    )
    return SentencePieceModel(
        scores,
        pa.array(surfaces, pa.binary()),
        *_build_trie(piece_texts),
        byte_ids=np.array([byte_ids[byte] for byte in sorted(byte_ids)], np.int32),
        unknown_id=unknown_id,
        prefix=" " if normalizer_spec.add_dummy_prefix else "",
        normalizer=(
            SentencePieceProcessor(model_proto=content) if needs_normalizer else None
        ),
    )


def code_points(text: str) -> np.ndarray:
    """Convert the text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def _build_trie(piece_texts: dict[int, str]) -> tuple[pd.Index, np.ndarray, np.ndarray]:
    transitions, piece_id_by_node = {}, {}
    joined_pairs = np.zeros(_PAIR_CLASSES**2, bool)
    for piece_id, piece in piece_texts.items():
        node = 0
        for character in piece:
            node = transitions.setdefault(
                node << _CODE_BITS | ord(character), len(transitions) + 1
            )
        piece_id_by_node[node] = piece_id
        joined_pairs[_pair_classes(code_points(piece))] = True
    node_ids = np.array(
        [piece_id_by_node.get(node, -1) for node in range(len(transitions) + 1)],
        np.int32,
    )
    return pd.Index(list(transitions), dtype=np.int64), node_ids, joined_pairs


def _pair_classes(codes: np.ndarray) -> np.ndarray:
    classes = codes & _PAIR_CLASSES - 1
    return classes[:-1] * _PAIR_CLASSES + classes[1:]
