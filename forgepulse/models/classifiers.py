"""Two classifiers that train on events before a split time and score the remaining events."""

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    concat_ws,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log1p,
    substring_index,
)

from forgepulse.errors import NotConvergedError
from forgepulse.functions.columns import ColumnOrName
from forgepulse.functions.events import is_automated, is_pull_request, is_push
from forgepulse.functions.words import extract_terms
from forgepulse.operators.timing import select_timed_events
from forgepulse.schema import (
    ACTION,
    FORKS_COUNT,
    LANGUAGE,
    LOGIN,
    MESSAGES,
    OPEN_ISSUES_COUNT,
    PUSH_SIZE,
    REPOSITORY,
)
from forgepulse.sources.scratch import stage, temporary_stages

logger = logging.getLogger(__name__)

NUM_HASH_FEATURES = 2**16
NUM_LANGUAGE_BUCKETS = 2**12

# Training converges when the relative decrease in loss falls below this value.
TOLERANCE = 1e-4

# Reaching this iteration limit raises an error, so an unconverged model is never used.
GIVE_UP_AFTER = 2_000


def score_automated_pushes(
    events: DataFrame, split_at: datetime, features: int = NUM_HASH_FEATURES
) -> DataFrame:
    """Return the ``is_bot`` label and model ``score`` for each push at or after ``split_at``.

    Features come only from the payload: message terms, presence of version numbers, branch prefix
    and push size. This lets the model also detect automation that uses an ordinary login.
    """
    has_version = concat_ws(" ", MESSAGES).rlike(r"\d\.\d")
    categorical_cols = {
        "version": has_version,
        "branch": substring_index("payload.ref", "/", 1),
        "size": floor(_log1p_clipped(PUSH_SIZE) * 2),
    }
    tags = [
        concat_ws("=", lit(name), col.cast("string"))
        for name, col in categorical_cols.items()
    ]
    tokens = array_union(extract_terms(MESSAGES), array(*tags))
    pushes = events.where(is_push() & F.col(LOGIN).isNotNull())
    pushes = select_timed_events(
        pushes, "id", is_automated().alias("is_bot"), tokens.alias("tokens")
    ).distinct()
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=features, binary=True
    )
    examples = hasher.transform(pushes).drop("tokens")
    return _fit_and_score(examples, "is_bot", "score", split_at, prior_variance=0.1)


def score_pull_request_merges(
    events: DataFrame, split_at: datetime, features: int = NUM_HASH_FEATURES
) -> DataFrame:
    """Return ``merged`` and ``merge_probability`` for each close event at or after ``split_at``.

    Features include change size, repository counters, and the hashed repository and language.
    Hashing avoids a skewed join on repository, and regularization shrinks the coefficients of rare
    repositories towards zero. Numeric, language and repository features use separate index ranges,
    so repositories can collide only with each other.
    """
    merged = F.col("payload.pull_request.merged")
    count_fields = {
        "additions": "payload.pull_request.additions",
        "deletions": "payload.pull_request.deletions",
        "changed_files": "payload.pull_request.changed_files",
        "forks": FORKS_COUNT,
        "open_issues": OPEN_ISSUES_COUNT,
    }
    numeric_cols = {
        **{name: _log1p_clipped(path) for name, path in count_fields.items()},
        **{f"no_{name}": F.col(path).isNull() for name, path in count_fields.items()},
        "automated": coalesce(is_automated(), lit(False)),
    }
    inputs = {
        **numeric_cols,
        "repository": F.col(REPOSITORY),
        "language": F.col(LANGUAGE),
    }
    closed_prs = events.where(
        is_pull_request() & (F.col(ACTION) == "closed") & merged.isNotNull()
    )
    named_inputs = [value.alias(name) for name, value in inputs.items()]
    closed_prs = select_timed_events(
        closed_prs, "id", merged.alias("merged"), *named_inputs
    ).distinct()
    for name, num_buckets in ("language", NUM_LANGUAGE_BUCKETS), (
        "repository",
        features,
    ):
        hasher = FeatureHasher(
            inputCols=[name], outputCol=f"hashed_{name}", numFeatures=num_buckets
        )
        closed_prs = hasher.transform(closed_prs)
    feature_cols = [*numeric_cols, "hashed_language", "hashed_repository"]
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        closed_prs
    )
    examples = assembled.select("id", "merged", "event_time", "features")
    return _fit_and_score(
        examples, "merged", "merge_probability", split_at, prior_variance=0.5
    )


def _log1p_clipped(column: ColumnOrName) -> Column:
    """Return ln(1 + column), treating null and negative values as 0."""
    return log1p(greatest(column, lit(0)))


def _fit_and_score(
    examples: DataFrame,
    label: str,
    score: str,
    split_at: datetime,
    prior_variance: float,
) -> DataFrame:
    """Fit a logistic regression with a Gaussian prior, and score examples from ``split_at`` on.

    If the training set lacks either class, every score is the smoothed positive rate.
    """
    if split_at.tzinfo is None:
        raise ValueError("The time at which to split needs a time zone")
    is_train = F.col("event_time") < lit(split_at)
    with temporary_stages(examples.sparkSession) as stage_temp:
        examples = stage_temp(examples)
        train_df = examples.where(is_train).withColumn(
            "label", F.col(label).cast("double")
        )
        num_train, num_positive = train_df.agg(count("*"), count_if(label)).first()
        test_df, probability = examples.where(~is_train), lit(
            (num_positive + 1) / (num_train + 2)
        )
        if 0 < num_positive < num_train:
            test_df = _fit(
                train_df, penalty=1 / (num_train * prior_variance)
            ).transform(test_df)
            probability = vector_to_array(F.col("probability"))[1]
        return stage(test_df.select("id", label, probability.alias(score)))


def _fit(train_df: DataFrame, penalty: float) -> LogisticRegressionModel:
    estimator = LogisticRegression(
        regParam=penalty, standardization=False, maxIter=GIVE_UP_AFTER, tol=TOLERANCE
    )
    model = estimator.fit(train_df)
    if model.summary.totalIterations >= GIVE_UP_AFTER:
        raise NotConvergedError(
            f"The loss was still falling after {GIVE_UP_AFTER} iterations"
        )
    logger.info(
        "The classifier converged after %d iterations", model.summary.totalIterations
    )
    return model
