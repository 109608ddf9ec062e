"""Filter low-quality documents using fixed rules and an isolation forest over text statistics.

Statistics are computed for every text in a single pass. Documents that are too short or too
repetitive fail outright. The forest gives the rest an anomaly score, and the rejection threshold is
calibrated on the labelled documents.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, pmod, struct

from civicflow.llm.corpus import (
    ROW_KEY_TYPE,
    get_unanimous_labels,
    select_keyed_texts,
    checkpoint_to_storage,
    working_tables,
)
from civicflow.llm.isolation_forest import IsolationForest
from civicflow.llm.words import (
    TokenizedTexts,
    iter_chunks,
    tokenize_whitespace,
    to_utf8_bytes,
    hash_word_ngrams,
)

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_punctuation",
    "n_stutters",
)

# Forest features as (numerator, denominator, scale). Each scale is roughly the range that common
# heuristic filters allow for that ratio.
RATIOS = (
    ("word_chars", "n_words", 7.0),
    ("n_symbols", "n_words", 0.1),
    ("n_capitals", "word_chars", 0.2),
    ("n_punctuation", "word_chars", 0.2),
    ("n_stutters", "n_words", 0.2),
    ("n_repeat_words", "n_words", 0.5),
    ("n_dup_lines", "n_lines", 0.5),
)

_CHARS_BY_STATISTIC = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_spaces": string.whitespace.encode(),
}
_REPEAT_NGRAM_SIZE = 3
_SCORE_STEPS = 1000
_VERDICT_COLUMN_TYPES = {
    "base_failed": "boolean",
    "kept": "boolean",
    "anomaly_score": "double",
}

Counts = Column | np.ndarray


@dataclass(frozen=True)
class QualityRules:
    """Limits for the fixed rules and hyperparameters for the isolation forest.

    The forest is trained on at most ``trees * sample_size`` documents, sampled by hash. Without
    both good and bad labels to calibrate on, scores at or above ``default_threshold`` are rejected.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    trees: int = 100
    sample_size: int = 256
    default_threshold: float = 0.85
    seed: int = 0


def score_quality(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, `STATISTICS`, ``base_failed``, ``kept`` and ``anomaly_score``.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line, ``n_repeat_words`` counts words covered by a repeated trigram, and
    ``n_stutters`` counts words equal to the preceding word.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad; null and conflicting labels
    are ignored. A null or empty text has no words and fails. Null and duplicate ids pass through
    unchanged, identical texts get identical results, and other columns are ignored.
    """
    stats_df = checkpoint_to_storage(_compute_statistics(docs))
    scored_df = _fit_quality_model(stats_df, labels, rules).judged(stats_df)
    return scored_df.select("row.doc_id", *STATISTICS, *_VERDICT_COLUMN_TYPES)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `score_quality` marks as ``kept``, with all of their columns.

    Statistics are recomputed, which is cheaper than shuffling the texts to join them to the scores.
    """
    with working_tables(docs.sparkSession) as materialize:
        model = _fit_quality_model(
            materialize(_compute_statistics(docs)), labels, rules
        )

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["doc"].field("text").cast(pa.large_string()).fill_null("")
            rows = batch.append_column("text", texts)
            statistics = pa.concat_batches(
                [
                    _compute_chunk_statistics(chunk["text"])
                    for chunk in iter_chunks([rows])
                ]
            )
            for chunk in iter_chunks(
                [rows.append_column("kept", model.verdict(statistics)["kept"])]
            ):
                yield chunk.select(["doc"]).filter(chunk["kept"])

    doc_structs = docs.select(struct("*").alias("doc"))
    return doc_structs.mapInArrow(filter_batches, doc_structs.schema).select("doc.*")


@dataclass(frozen=True)
class _QualityModel:
    rules: QualityRules
    forest: IsolationForest
    threshold: float

    def verdict(self, statistics: pa.RecordBatch) -> pa.RecordBatch:
        """Compute the columns in `_VERDICT_COLUMN_TYPES` for each row."""
        n_words, n_repeat_words = (
            statistics[name].to_numpy() for name in ("n_words", "n_repeat_words")
        )
        base_failed = _fails_base_rules(n_words, n_repeat_words, self.rules)
        scores = self.forest.scores(_compute_ratio_features(statistics))
        keep_mask = ~base_failed & (scores < self.threshold)
        return pa.record_batch(
            [base_failed, keep_mask, scores], list(_VERDICT_COLUMN_TYPES)
        )

    def judged(self, stats_df: DataFrame) -> DataFrame:
        """Append the `verdict` columns to a DataFrame of statistics."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    [*batch.columns, *self.verdict(batch).columns], list(column_types)
                )

        column_types = dict(stats_df.dtypes) | _VERDICT_COLUMN_TYPES
        return stats_df.mapInArrow(
            score_batches, ", ".join(map(" ".join, column_types.items()))
        )


def _fit_quality_model(
    stats_df: DataFrame, labels: DataFrame, rules: QualityRules
) -> _QualityModel:
    passed_df = stats_df.where(
        ~_fails_base_rules(col("n_words"), col("n_repeat_words"), rules)
    )
    passed_df = passed_df.select("row.*", *STATISTICS)
    with working_tables(stats_df.sparkSession) as materialize:
        labelled_df = materialize(
            passed_df.join(get_unanimous_labels(labels, "quality"), "doc_id")
        )
        forest = _fit_forest(labelled_df.where("label = 1"), passed_df, rules)
        uncalibrated = _QualityModel(rules, forest, rules.default_threshold)
        return _QualityModel(
            rules, forest, _calibrate_threshold(uncalibrated.judged(labelled_df), rules)
        )


def _fails_base_rules(
    n_words: Counts, n_repeat_words: Counts, rules: QualityRules
) -> Counts:
    return (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )


def _compute_ratio_features(statistics: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Compute the `RATIOS` features, so that length alone does not make a document anomalous."""
    counts = {name: statistics[name].to_numpy() for name in STATISTICS}
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1) / scale
        for numerator, denominator, scale in RATIOS
    ]
    return np.column_stack(ratios)


def _fit_forest(
    good_df: DataFrame, passed_df: DataFrame, rules: QualityRules
) -> IsolationForest:
    """Fit the forest on good documents, so that common low-quality text is not learned as normal.

    If too few are labelled good, fall back to all documents that passed the fixed rules.
    """
    max_samples = rules.trees * rules.sample_size
    for df in (good_df, passed_df):
        training_df = df.select("text_hash", *STATISTICS).distinct()
        if (count := training_df.count()) >= rules.sample_size // 8:
            break
    # Downsample before the limit so that each task does not send a full sample of its own.
    training_df = training_df.where(
        pmod("text_hash", lit(max(count // max_samples, 1))) == 0
    )
    features = _compute_ratio_features(
        training_df.orderBy("text_hash").limit(max_samples).toArrow()
    )
    return IsolationForest.grow(features, rules.trees, rules.sample_size, rules.seed)


def _calibrate_threshold(labelled_df: DataFrame, rules: QualityRules) -> float:
    """Return the threshold that misclassifies the fewest labelled rows, or the middle one if tied."""
    score_bin = floor(col("anomaly_score") * _SCORE_STEPS).alias("step")
    histogram = np.zeros((2, _SCORE_STEPS + 2))
    for label, bin_index, count in (
        labelled_df.groupBy("label", score_bin).count().collect()
    ):
        histogram[label, bin_index + 1] = count
    bad_below, good_below = histogram.cumsum(axis=1)
    if not (bad_below[-1] and good_below[-1]):
        return rules.default_threshold
    errors = bad_below + good_below[-1] - good_below
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _SCORE_STEPS)


def _compute_statistics(docs: DataFrame) -> DataFrame:
    def compute_batch_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield _compute_chunk_statistics(chunk["text"]).append_column(
                "row", chunk["row"]
            )

    columns = [*(f"{name} long" for name in STATISTICS), f"row {ROW_KEY_TYPE}"]
    return select_keyed_texts(docs).mapInArrow(
        compute_batch_statistics, ", ".join(columns)
    )


def _compute_chunk_statistics(chunk: pa.Array) -> pa.RecordBatch:
    texts = to_utf8_bytes(chunk)
    words = tokenize_whitespace(chunk)
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    statistics = {
        name: byte_counts[:, list(chars)].sum(axis=1)
        for name, chars in _CHARS_BY_STATISTIC.items()
    }
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    statistics |= {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(chunk).to_numpy() - statistics["n_spaces"],
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        **_count_repetitions(words),
    }
    return pa.record_batch(
        {name: pa.array(statistics[name], pa.int64()) for name in STATISTICS}
    )


def _count_repetitions(words: TokenizedTexts) -> dict[str, np.ndarray]:
    text_indices = words.owners
    n_texts = len(words.counts)
    starts, ngram_hashes = hash_word_ngrams(words, _REPEAT_NGRAM_SIZE)
    repeated_starts = starts[
        pd.Index(ngram_hashes.view(np.int64) ^ text_indices[starts]).duplicated(
            keep=False
        )
    ]
    in_repeated_ngram = np.zeros(len(text_indices), bool)
    for offset in range(_REPEAT_NGRAM_SIZE):
        in_repeated_ngram[repeated_starts + offset] = True
    repeats_previous = (words.hashes[1:] == words.hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    return {
        "n_repeat_words": np.bincount(
            text_indices[in_repeated_ngram], minlength=n_texts
        ),
        "n_stutters": np.bincount(
            text_indices[1:][repeats_previous], minlength=n_texts
        ),
    }
