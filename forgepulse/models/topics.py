"""Topic modelling of commit messages, with a topic distribution for each repository.

Uses latent Dirichlet allocation (LDA), fitted by batch variational EM (Blei, Ng and Jordan, 2003).
Every iteration reads every document. Words are hashed into a fixed number of buckets, so the model
size is independent of the vocabulary and no word is dropped.
"""

import logging
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode_outer,
    get,
    lit,
    log,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from forgepulse.functions.draws import DEFAULT_SEED
from forgepulse.functions.events import is_push, repository
from forgepulse.functions.words import extract_terms
from forgepulse.operators.ordering import ranking_order, top_n_per_group
from forgepulse.schema import MESSAGES
from forgepulse.sources.scratch import stage, temporary_stages
from forgepulse.tasks import map_batches

logger = logging.getLogger(__name__)

NUM_WORD_BUCKETS = 2**16
WORDS_PER_LABEL = 6

# Training converges when an iteration reassigns less than this fraction of the total word weight.
TOLERANCE = 0.02

# Inference for a document converges when no topic proportion changes by more than this.
_INFERENCE_TOLERANCE = 1e-3

_OUTPUT_SCHEMA = "repository string, topic_id int, top_words string, share double"


def repository_topics(
    events: DataFrame,
    topics: int = 10,
    num_buckets: int = NUM_WORD_BUCKETS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each topic's ``top_words`` and ``share`` for every repository.

    A single message is too short to capture word co-occurrence, so a repository's messages form one
    document. Documents are bags of words with at most ``num_buckets`` entries, and counts are
    log-scaled so that the busiest repository does not dominate the topics. A repository whose
    pushes contain only stop words, or no words, gets a uniform distribution.
    """
    spark = events.sparkSession
    with temporary_stages(spark) as stage_temp:
        weights = stage_temp(_compute_word_weights(events, num_buckets))
        if weights.dropna().isEmpty():
            return spark.createDataFrame([], _OUTPUT_SCHEMA)
        documents = stage_temp(_build_documents(weights))
        topic_weights = _fit(documents, num_buckets, topics, seed)

        labels = lit(_label_topics(weights, topic_weights))
        model = spark.sparkContext.broadcast(_topic_word_probs(topic_weights))
        doc_topics = map_batches(
            documents,
            _infer_topic_shares,
            "repository string, mix array<double>",
            model=model,
        )
        shares = stage(doc_topics).select(
            "repository", posexplode("mix").alias("topic_id", "share")
        )
    label = get(labels, "topic_id").alias("top_words")
    return shares.select("repository", "topic_id", label, "share")


def _compute_word_weights(events: DataFrame, num_buckets: int) -> DataFrame:
    """Compute log-scaled term frequencies per repository from deduplicated pushes.

    Stop words and pushes without words map to a null word, so their repository is not dropped.
    """
    is_stop_word = col("term").isin(StopWordsRemover.loadDefaultStopWords("english"))
    bucket = when(col("word").isNotNull(), pmod(xxhash64("word"), lit(num_buckets)))
    return (
        events.where(is_push() & repository().isNotNull())
        .select("id", repository(), col(MESSAGES).alias("messages"))
        .distinct()
        .select("repository", explode_outer(extract_terms("messages")).alias("term"))
        .groupBy("repository", when(~is_stop_word, col("term")).alias("word"))
        .agg((1 + log(F.count("*"))).alias("weight"))
        .withColumn("slot", bucket)
    )


def _build_documents(weights: DataFrame) -> DataFrame:
    bucket_weights = weights.groupBy("repository", "slot").agg(
        F.sum("weight").alias("weight")
    )
    entry = when(col("slot").isNotNull(), struct("slot", "weight"))
    return bucket_weights.groupBy("repository").agg(
        sort_array(collect_list(entry)).alias("bag")
    )


def _fit(documents: DataFrame, num_buckets: int, topics: int, seed: int) -> np.ndarray:
    """Run EM to convergence and return the word weight assigned to each bucket and topic."""
    topic_weights = np.random.default_rng(seed).gamma(2.0, size=(num_buckets, topics))
    totals = [F.sum(col("assigned")[topic]) for topic in range(topics)]
    for iteration in count(1):
        model = documents.sparkSession.sparkContext.broadcast(
            _topic_word_probs(topic_weights)
        )
        partial_stats = map_batches(
            documents,
            _compute_sufficient_stats,
            "slot long, assigned array<double>",
            model=model,
        )
        used_buckets, *sums = (
            partial_stats.groupBy("slot").agg(*totals).toArrow().columns
        )
        model.destroy()
        previous = topic_weights
        topic_weights = np.zeros_like(topic_weights)
        topic_weights[used_buckets.to_numpy()] = np.column_stack(sums)
        if np.abs(topic_weights - previous).sum() / 2 < TOLERANCE * topic_weights.sum():
            logger.info(
                "The topics settled after %d passes over all documents", iteration
            )
            return topic_weights


def _label_topics(weights: DataFrame, topic_weights: np.ndarray) -> list[str]:
    """Label each topic with the words that are both frequent in it and rare in other topics."""
    used_buckets = np.flatnonzero(topic_weights.any(axis=1))
    smoothed = topic_weights[used_buckets] + 1 / topic_weights.shape[1]
    probs = smoothed / smoothed.sum(axis=0)
    term_scores = probs * np.log(probs / probs.mean(axis=1, keepdims=True))
    score_per_weight = term_scores / topic_weights[used_buckets].sum(
        axis=1, keepdims=True
    )
    bucket_scores = pa.table(
        {"slot": used_buckets, "per_weight": _to_list_array(score_per_weight)}
    )

    # Words in the same hash bucket split its score in proportion to their weight.
    words = (
        weights.dropna().groupBy("word", "slot").agg(F.sum("weight").alias("weight"))
    )
    scores = (
        words.join(
            broadcast(weights.sparkSession.createDataFrame(bucket_scores)), "slot"
        )
        .select("word", "weight", posexplode("per_weight").alias("topic_id", "score"))
        .withColumn("score", col("score") * col("weight"))
    )
    top_words = top_n_per_group(
        scores, "topic_id", ranking_order("score", "word"), WORDS_PER_LABEL
    )
    ranked = sorted(top_words.select("position", "topic_id", "word").collect())
    return [
        " ".join(word for _, topic_id, word in ranked if topic_id == topic)
        for topic in range(topic_weights.shape[1])
    ]


def _compute_sufficient_stats(
    batches: Iterable[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Run the E-step on one partition and yield its total word weight per bucket and topic."""
    topic_weights = np.zeros_like(model.value)
    for batch in batches:
        buckets, weights, doc_sizes = _entries(batch["bag"])
        gamma = _infer_dirichlet_params(buckets, weights, doc_sizes, model.value)
        for topic, allocations in enumerate(
            _allocate_word_weights(model.value[buckets], weights, doc_sizes, gamma).T
        ):
            topic_weights[:, topic] += np.bincount(
                buckets, allocations, len(topic_weights)
            )
    used_buckets = np.flatnonzero(topic_weights.any(axis=1))
    yield pa.record_batch(
        {"slot": used_buckets, "assigned": _to_list_array(topic_weights[used_buckets])}
    )


def _infer_topic_shares(
    batches: Iterable[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        gamma = _infer_dirichlet_params(*_entries(batch["bag"]), model.value)
        shares = _to_list_array(gamma / gamma.sum(axis=1, keepdims=True))
        yield pa.record_batch({"repository": batch["repository"], "mix": shares})


def _infer_dirichlet_params(
    buckets: np.ndarray,
    weights: np.ndarray,
    doc_sizes: np.ndarray,
    word_probs: np.ndarray,
) -> np.ndarray:
    """Infer the Dirichlet topic parameters (gamma), updating each document until it converges."""
    num_topics = word_probs.shape[1]
    gamma = np.ones((len(doc_sizes), num_topics))
    probs = word_probs[buckets]
    active_docs = np.flatnonzero(doc_sizes)
    doc_sizes = doc_sizes[doc_sizes > 0]
    while len(active_docs):
        allocations = _allocate_word_weights(
            probs, weights, doc_sizes, gamma[active_docs]
        )
        updated = 1 / num_topics + np.add.reduceat(
            allocations, np.cumsum(doc_sizes) - doc_sizes
        )
        unconverged = np.abs(updated - gamma[active_docs]).max(
            axis=1
        ) > _INFERENCE_TOLERANCE * updated.sum(axis=1)
        gamma[active_docs] = updated
        entry_mask = np.repeat(unconverged, doc_sizes)
        active_docs = active_docs[unconverged]
        doc_sizes = doc_sizes[unconverged]
        probs = probs[entry_mask]
        weights = weights[entry_mask]
    return gamma


def _allocate_word_weights(
    probs: np.ndarray, weights: np.ndarray, doc_sizes: np.ndarray, gamma: np.ndarray
) -> np.ndarray:
    """Split each entry's weight across topics in proportion to their posterior probabilities."""
    scores = probs * np.repeat(_exp_digamma(gamma), doc_sizes, axis=0)
    return scores * (weights / scores.sum(axis=1))[:, None]


def _topic_word_probs(topic_weights: np.ndarray) -> np.ndarray:
    """Return each bucket's geometric mean probability per topic. The prior covers used buckets."""
    prior = 1 / topic_weights.shape[1]
    totals = topic_weights.sum(axis=0) + prior * topic_weights.any(axis=1).sum()
    return _exp_digamma(topic_weights + prior) / _exp_digamma(totals)


def _exp_digamma(values: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) to three digits using the asymptotic series at x + 2."""
    shifted = values + 1.5
    return (shifted + 1 / (24 * shifted) - 37 / (5760 * shifted**3)) * np.exp(
        -1 / values - 1 / (values + 1)
    )


def _entries(bags: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten bags of words into bucket indices, weights and per-document entry counts."""
    buckets, weights = bags.flatten().flatten()
    return buckets.to_numpy(), weights.to_numpy(), bags.value_lengths().to_numpy()


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
