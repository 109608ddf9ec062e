"""Score documents for toxicity using weak supervision.

1. Lexicon and pattern voters (labelling functions) vote on every document. Additional lexicons are
   mined from labelled rows to cover languages and slang that the built-in voters miss.
2. A label model estimates voter accuracies and correlations from the votes on all documents.
3. Its posterior probabilities serve as soft labels for training a bag-of-words logistic regression
   on the whole corpus. That classifier produces the final score from the text alone.
"""

import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    log,
    posexplode,
    size,
    sort_array,
    when,
    xxhash64,
)

from civicflow.llm.corpus import (
    get_unanimous_labels,
    checkpoint_to_storage,
    select_texts,
)
from civicflow.llm.label_model import LabelModel
from civicflow.llm.voters import VOTERS, VoterEnsemble, Voter
from civicflow.llm.words import (
    group_offsets,
    iter_chunks,
    tokenize_normalized,
    count_hashes,
)

# Maps a chunk and the row indices and IDs of its distinct words to a toxicity probability per text.
_PosteriorFn = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]

# Sentinel word ID added to every text, so its counts are the corpus totals.
_ANY_WORD = -1
_STEM_BYTES = 5
_NAMED_WORDS = 3
_CHUNKS_PER_MERGE = 8


@dataclass(frozen=True)
class WeakSupervisionConfig:
    """Voters, model size limits and training hyperparameters.

    Lexicons are mined from at most ``max_labels`` labelled rows, sampled by hash, which bounds the
    broadcast size. The classifier uses the ``max_words`` words most associated with the soft
    labels, among those whose likelihood-ratio statistic is at least ``min_evidence``.
    """

    voters: tuple[Voter, ...] = VOTERS
    mined_lexicons: int = 8
    max_labels: int = 200_000
    max_words: int = 20_000
    min_evidence: float = 7.0
    penalty: float = 0.2
    iterations: int = 40


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: WeakSupervisionConfig = WeakSupervisionConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability (0 to 1) that its text is toxic.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1) and may be partial or empty. Null and
    conflicting labels are ignored. Null or empty text scores the same as text with no vocabulary
    words, which is 0 if the corpus has no such words at all. Identical texts get identical scores.
    Null and duplicate IDs pass through unchanged, and other columns are ignored.
    """
    shuffled_labels = get_unanimous_labels(labels, "toxic").orderBy(xxhash64("doc_id"))
    sampled_labels = checkpoint_to_storage(shuffled_labels.limit(config.max_labels))
    texts = select_texts(docs).join(broadcast(sampled_labels), "doc_id", "left")
    voters = [*config.voters, *_mine_lexicons(texts.where("label IS NOT NULL"), config)]
    ensemble = VoterEnsemble(voters)

    def apply_voters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, row_indices, word_ids in _tokenize_batches(batches):
            votes = ensemble.votes(chunk["text"], row_indices, word_ids)
            yield pa.record_batch({"label": chunk["label"], "votes": votes})

    def compute_posterior(
        chunk: pa.RecordBatch, row_indices: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        return label_model.posterior(
            ensemble.votes(chunk["text"], row_indices, word_ids)
        )

    votes = texts.mapInArrow(apply_voters, "label int, votes long")
    label_model = LabelModel.fit(votes, [voter.trust for voter in voters])
    vocabulary = {word for voter in voters for word in voter.words}
    vocabulary.update(
        _select_toxic_words(select_texts(docs), compute_posterior, config)
    )
    examples = checkpoint_to_storage(
        _build_training_examples(
            select_texts(docs), compute_posterior, sorted(vocabulary)
        )
    )
    examples_with_labels = examples.join(broadcast(sampled_labels), "doc_id", "left")
    return _train_and_score(examples_with_labels, len(vocabulary), config)


def _mine_lexicons(
    labelled_texts: DataFrame, config: WeakSupervisionConfig
) -> list[Voter]:
    """Build lexicons from the most predictive words in toxic rows that the configured voters miss.

    Each row contributes only its top-ranked words; otherwise a heavily duplicated row would add all
    of its benign words too. Words are assigned to lexicons round-robin, so a text containing
    several of them gets several votes.
    """
    ensemble = VoterEnsemble(config.voters)

    def has_any_vote(
        chunk: pa.RecordBatch, row_indices: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        return (ensemble.votes(chunk["text"], row_indices, word_ids) > 0).astype(float)

    ranked_words = _select_toxic_words(
        labelled_texts, lambda chunk, *_: chunk["label"].to_numpy(), config
    )
    false_negatives = _build_training_examples(
        labelled_texts.where("label = 1"), has_any_vote, ranked_words
    ).where("belief = 0")
    top_ranks = false_negatives.select(
        explode(F.slice(sort_array("words"), 1, _NAMED_WORDS))
    ).distinct()
    word_ids = [ranked_words[rank] for (rank,) in sorted(top_ranks.collect())]
    return [
        Voter(f"mined {i}", 0.6, tuple(word_ids[i :: config.mined_lexicons]))
        for i in range(min(config.mined_lexicons, len(word_ids)))
    ]


def _select_toxic_words(
    texts: DataFrame, posterior_fn: _PosteriorFn, config: WeakSupervisionConfig
) -> list[int]:
    """Return statistically significant, mostly toxic words, by descending smoothed toxic rate."""

    def count_chunk_words(
        chunk: pa.RecordBatch, row_indices: np.ndarray, word_ids: np.ndarray
    ) -> pa.Table:
        posteriors = posterior_fn(chunk, row_indices, word_ids).astype(float)
        word_ids = np.append(word_ids, np.full(len(chunk), _ANY_WORD))
        toxic_weights = np.append(posteriors[row_indices], posteriors)
        return _aggregate_word_counts(
            pa.table(
                {
                    "word": word_ids,
                    "toxic": toxic_weights,
                    "docs": np.ones(len(word_ids)),
                }
            )
        )

    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk_counts = itertools.starmap(count_chunk_words, _tokenize_batches(batches))
        while tables := list(itertools.islice(chunk_counts, _CHUNKS_PER_MERGE)):
            yield from _aggregate_word_counts(pa.concat_tables(tables)).to_batches()

    word_counts = checkpoint_to_storage(
        texts.mapInArrow(count_partition_words, "word long, toxic double, docs double")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs"))
        .where((col("toxic") > col("docs") / 2) | (col("word") == _ANY_WORD))
    )
    corpus_totals = word_counts.where(col("word") == _ANY_WORD).first()
    if corpus_totals is None:
        return []
    base_rate = (corpus_totals.toxic + 1) / (corpus_totals.docs + 2)
    num_toxic = col("toxic")
    num_docs = col("docs")
    log_likelihood_ratio = _log_likelihood_term(
        num_toxic, num_docs * base_rate
    ) + _log_likelihood_term(num_docs - num_toxic, num_docs * (1 - base_rate))
    g_statistic = F.round(2 * log_likelihood_ratio, 6)
    top_words = (
        word_counts.where(
            (num_toxic > num_docs * base_rate) & (g_statistic >= config.min_evidence)
        )
        .orderBy(g_statistic.desc(), "word")
        .limit(config.max_words)
        .select(-F.round(num_toxic / (num_docs + 2), 9), "word")
    )
    return [word for _, word in sorted(top_words.collect())]


def _aggregate_word_counts(counts: pa.Table) -> pa.Table:
    aggregations = [("toxic", "sum"), ("docs", "sum")]
    totals = counts.group_by("word", use_threads=False).aggregate(aggregations)
    return totals.select(["word", "toxic_sum", "docs_sum"]).rename_columns(
        counts.column_names
    )


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)


def _build_training_examples(
    texts: DataFrame, posterior_fn: _PosteriorFn, vocabulary: Sequence[int]
) -> DataFrame:
    """Return each text's posterior as ``belief`` and its vocabulary indices as ``words``."""
    vocab_lookup = pd.Index(vocabulary, dtype=np.int64)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, row_indices, word_ids in _tokenize_batches(batches):
            vocab_indices = vocab_lookup.get_indexer(word_ids).astype(np.int32)
            offsets = group_offsets(
                np.bincount(row_indices[vocab_indices >= 0], minlength=len(chunk))
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "belief": posterior_fn(chunk, row_indices, word_ids),
                    "words": pa.ListArray.from_arrays(
                        offsets.astype(np.int32), vocab_indices[vocab_indices >= 0]
                    ),
                }
            )

    return texts.mapInArrow(featurize, "doc_id long, belief double, words array<int>")


def _train_and_score(
    examples: DataFrame, vocab_size: int, config: WeakSupervisionConfig
) -> DataFrame:
    """Train a logistic regression on the posteriors of all rows, then score each row.

    Rows with the same words are aggregated for training. Labelled rows use their label as the
    posterior, and less confident posteriors get lower weights.
    """
    posterior = coalesce("label", "belief")
    confidence = (2 * posterior - 1) ** 2
    label_weights = array(confidence * (1 - posterior), confidence * posterior)
    training_df = checkpoint_to_storage(
        examples.select("words", posexplode(label_weights).alias("label", "weight"))
        .groupBy("words", "label")
        .agg(F.sum("weight").alias("weight"))
    )
    total_weight, max_word_count = training_df.agg(
        F.sum("weight"), F.max(size("words"))
    ).first()
    if not max_word_count:
        return examples.select("doc_id", lit(0.0).alias("score"))
    vocabulary = [str(i) for i in range(vocab_size)]
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "words", "features")

    def with_features(df: DataFrame) -> DataFrame:
        return vectorizer.transform(
            df.withColumn("words", col("words").cast("array<string>"))
        )

    classifier = LogisticRegression(
        weightCol="weight",
        regParam=config.penalty / total_weight,
        elasticNetParam=0.9,
        standardization=False,
        maxIter=config.iterations,
    ).fit(with_features(training_df))
    predictions = classifier.transform(with_features(examples))
    return predictions.select(
        "doc_id", vector_to_array("probability")[1].alias("score")
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each chunk with the row index and word ID of every distinct word in each text.

    Prefix stems of longer words also count as words, so inflected forms share their statistics.
    """
    for chunk in iter_chunks(batches):
        tokens = tokenize_normalized(chunk["text"])
        row_indices, (long_words, stems) = tokens.owners, tokens.stems(_STEM_BYTES)
        yield chunk, *count_hashes(
            np.append(row_indices, row_indices[long_words]),
            np.append(tokens.hashes, stems),
        )[:2]
