"""Test the label model on simulated voters and the toxicity classifier on held-out labels."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from civicflow.llm.corpus import read_corpus
from civicflow.llm.label_model import LabelModel
from civicflow.llm.queries import toxicity_scores
from civicflow.llm.toxicity import score_toxicity
from civicflow.llm.voters import VOTERS, VoterEnsemble, word_ids
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

# All abusive text in this file is synthetic test data.


def labels(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def collect_flagged_ids(scores_df: DataFrame) -> set[int]:
    return {row.doc_id for row in scores_df.collect() if row.score >= 0.5}


@pytest.mark.parametrize(
    "text, voters",
    [
        ("You're such an IDIOT!", {"insults", "personal attack"}),
        ("Shut up, or I'll hurt you", {"dismissal", "threat"}),
        ("what a load of sh*t", {"masked profanity"}),
        ("The shop shuts up at six; an oxymoron of a classic.", set()),
    ],
)
def test_text_triggers_expected_voters(text: str, voters: set[str]):
    token_ids = np.array(word_ids(text))
    (vote_mask,) = VoterEnsemble(VOTERS).votes(
        pa.array([text]), np.zeros_like(token_ids), token_ids
    )
    assert {
        voter.name for bit, voter in enumerate(VOTERS) if vote_mask >> bit & 1
    } == voters


def test_label_model_learns_accuracies_and_voter_correlation_without_labels(
    spark: SparkSession,
):
    rng = np.random.default_rng(0)
    true_labels = rng.random(30_000) < 0.2
    rates = np.array([[0.02, 0.05, 0.01, 0.03, 0.1], [0.7, 0.6, 0.5, 0.8, 0.4]])
    vote_matrix = rng.random((len(true_labels), 5)) < rates[true_labels.astype(int)]
    vote_masks = np.column_stack([vote_matrix, vote_matrix[:, 4]]) @ (1 << np.arange(6))
    votes_df = table(
        spark,
        [(int(mask), None) for mask in vote_masks],
        votes=pa.int64(),
        label=pa.int32(),
    )
    model = LabelModel.fit(votes_df, trust=[0.5] * 6)
    assert model.positive_share == pytest.approx(0.2, abs=0.04)
    assert model.rates[0, :, 0] == pytest.approx(rates[:, 0], abs=0.08)
    assert model.parents[5] == 4 or model.parents[4] == 5
    correlated_posterior, independent_posterior = model.posterior(
        np.array([0b110000, 0b001001])
    )
    assert correlated_posterior < 0.2 and independent_posterior > 0.8


def test_classifier_learns_word_not_covered_by_voters(spark: SparkSession):
    texts = [f"{generate_text(n, 40)} you stupid, worthless grobnik" for n in range(40)]
    texts += [generate_text(n, 40) for n in range(40, 300)] + ["what a grobnik"]
    scores = dict(
        score_toxicity(documents(spark, enumerate(texts)), labels(spark, [])).collect()
    )
    assert (
        min(scores[n] for n in range(40)) > 0.9
        and max(scores[n] for n in range(40, 300)) < 0.1
    )
    assert scores[300] > 2 * scores[299]


def test_classifier_learns_words_from_labels_without_overfitting_duplicates(
    spark: SparkSession,
):
    slurs = ["zorblat", "quenk", "wumpix", "yarzo"]
    texts = [
        f"{generate_text(n, 40)} {slurs[n % 4]} {slurs[(n + 1) % 4]}" for n in range(60)
    ]
    texts += [f"{generate_text(0, 300)} quenk yarzo"] * 100
    texts += [
        f"{generate_text(n, 200)} {generate_text(0, 300).split()[n - 160]}"
        for n in range(160, 460)
    ]
    label_rows = [(n, int(n < 160)) for n in range(460) if n % 3] + [
        (0, None),
        (None, 1),
        (1, 0),
    ]
    scores_df = score_toxicity(
        documents(spark, enumerate(texts)), labels(spark, label_rows)
    )
    assert collect_flagged_ids(scores_df) == set(range(160))


def test_scores_all_edge_case_rows(spark: SparkSession):
    rows = [
        *make_edge_case_rows(),
        (1, f"{generate_text(1, 30_000)} shut up, you pathetic moron"),
    ]
    scores_df = score_toxicity(
        with_conflicting_columns(documents(spark, rows)), labels(spark, [])
    )
    assert scores_df.filter("score BETWEEN 0 AND 1").count() == len(rows)
    assert collect_flagged_ids(scores_df) == {1}


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no text"])
def test_scores_default_to_zero_without_training_data(
    spark: SparkSession, rows: list[tuple]
):
    scores_df = score_toxicity(documents(spark, rows), labels(spark, [(1, 1)]))
    assert scores_df.collect() == [(doc_id, 0.0) for doc_id, _ in rows]


def test_recall_and_precision_on_held_out_sample(
    spark: SparkSession, sample_data: Path
):
    data_dir = str(sample_data / "sf0.1")
    held_out_df = toxicity_scores(spark, data_dir).filter("held_out")
    rows = held_out_df.join(read_corpus(spark, data_dir, "labels"), "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.85
    assert np.mean([row.toxic for row in rows if row.predicted]) >= 0.95
