"""Test n-best segmentation against exhaustive enumeration and the SentencePiece library."""

import itertools
import random
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as proto

from civicflow.llm.piece_model import SentencePieceModel, load_piece_model
from civicflow.llm.pieces import decode_pieces, encode_pieces, explode_segmentations
from civicflow.llm.queries import piece_encodings
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model() -> SentencePieceModel:
    return load_piece_model()


def collect_nbest_segmentations(
    spark: SparkSession, texts: list[str], model: SentencePieceModel, n_best: int
) -> list[list[Row]]:
    rows_by_doc = defaultdict(list)
    encoded_df = encode_pieces(documents(spark, enumerate(texts)), model, n_best)
    for row in sorted(explode_segmentations(encoded_df).collect()):
        rows_by_doc[row.doc_id].append(row)
    return list(rows_by_doc.values())


def enumerate_segmentations(
    remaining: bytes, vocab: dict[bytes, int]
) -> Iterator[tuple[int, ...]]:
    if not remaining:
        yield ()
    for size in range(1, len(remaining) + 1):
        if remaining[:size] in vocab:
            for ids in enumerate_segmentations(remaining[size:], vocab):
                yield vocab[remaining[:size]], *ids


def test_nbest_matches_exhaustive_enumeration(
    spark: SparkSession, model: SentencePieceModel
):
    vocab = {
        model.surfaces[piece_id].as_py(): int(piece_id)
        for piece_id in model.node_ids
        if piece_id >= 0
    }
    texts = [
        "a",
        "the the the",
        "unbelievable",
        "x  y,   z",
        "déjà vu 42",
        "aaaaaaaaaa",
        "7",
    ]
    for text, rows in zip(texts, collect_nbest_segmentations(spark, texts, model, 12)):
        segmentations = enumerate_segmentations(f" {text}".encode(), vocab)
        scores = {ids: model.scores[list(ids)].sum() for ids in segmentations}
        top_scores = sorted(scores.values(), reverse=True)[:12]
        assert [row.score for row in rows] == pytest.approx(top_scores)
        assert [scores.pop(tuple(row.ids)) for row in rows] == pytest.approx(top_scores)


def test_unigram_nbest_matches_sentencepiece(spark: SparkSession, tmp_path: Path):
    rng = random.Random(9)
    model_proto = proto.ModelProto()
    model_proto.pieces.add(piece="<unk>", type=proto.ModelProto.SentencePiece.UNKNOWN)
    words = [
        "".join(letters)
        for n in range(4)
        for letters in itertools.product("abc", repeat=n)
    ]
    for piece in [*words[1:], *(f"▁{word}" for word in words)]:
        model_proto.pieces.add(piece=piece, score=-rng.uniform(2, 9))
    path = tmp_path / "handmade.model"
    path.write_bytes(model_proto.SerializeToString())
    processor = SentencePieceProcessor(model_file=str(path))
    texts = [
        " abc  cab ",
        *(" ".join(rng.sample(words[13:], 3)) + "a" for _ in range(30)),
    ]
    for text, rows in zip(
        texts, collect_nbest_segmentations(spark, texts, load_piece_model(str(path)), 6)
    ):
        reference_nbest = processor.nbest_encode(text, nbest_size=6)
        expected = [sum(map(processor.get_score, ids)) for ids in reference_nbest]
        assert [row.score for row in rows] == pytest.approx(expected, abs=1e-4)
        assert {processor.decode(row.ids) for row in rows} == {" ".join(text.split())}


def test_all_segmentations_round_trip_for_edge_case_rows(
    spark: SparkSession, model: SentencePieceModel
):
    rows = [
        *make_edge_case_rows(),
        (1, "<s> <0x41> <unk>\r\n\U0010ffff"),
        (2, "=" * 20_000),
        (3, "  a "),
    ]
    encoded_df = encode_pieces(
        with_conflicting_columns(documents(spark, rows)), model, n_best=3
    )
    decoded_df = explode_segmentations(encoded_df).select(
        "doc_id", decode_pieces(col("ids"), model)
    )
    expected = [(doc_id, text or "") for doc_id, text in rows]
    assert set(decoded_df.collect()) == set(expected)
    checks = encoded_df.select("doc_id", "round_trip", col("n_tokens") > 0).collect()
    assert checks == [(doc_id, True, bool(text)) for doc_id, text in rows]


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no text"])
def test_handles_empty_input_and_null_text(
    spark: SparkSession, model: SentencePieceModel, rows: list[tuple]
):
    encoded_rows = encode_pieces(documents(spark, rows), model).collect()
    assert encoded_rows == [(doc_id, [], 0, 0.0, True, []) for doc_id, _ in rows]


def test_decodes_control_byte_and_out_of_vocabulary_ids(
    spark: SparkSession, model: SentencePieceModel
):
    expected = {
        (1, 22557, 1526, 2): "Hello world",
        (258,): "�",
        (22557, -5): "Hello ⁇ ",
    }
    ids_df = table(
        spark, [(list(ids),) for ids in expected] + [(None,)], ids=pa.list_(pa.int32())
    )
    decoded_rows = ids_df.select(decode_pieces(col("ids"), model)).collect()
    assert [text for (text,) in decoded_rows] == [*expected.values(), None]


def test_piece_encodings_query_on_sample_data(spark: SparkSession, sample_data: Path):
    encoded_df = piece_encodings(spark, str(sample_data / "sf0.001"))
    assert encoded_df.filter("round_trip AND size(alternatives) > 0").count() == 200
