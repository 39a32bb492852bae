"""Forecast each repository's commit count for a given day from its prior history."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    col,
    collect_set,
    datediff,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    sqrt,
    try_divide,
    weekday,
    when,
)

from forgepulse.functions.columns import null_to_zero
from forgepulse.functions.times import utc_date
from forgepulse.operators.hourly_series import drop_null_hours
from forgepulse.sources.scratch import stage, temporary_stages

# Half-lives, in days, of the short-term and long-term exponentially weighted means.
HALF_LIVES = {"recent": 2.0, "usual": 28.0}

# Cap on log-scale predictions: no commit count can exceed e to this power.
_MAX_LOG_VALUE = 44.0

_SATURDAY = 5


def forecast_commits(hourly: DataFrame, forecast_date: date) -> DataFrame:
    """Return previous-day, actual and predicted commits per repository for ``forecast_date``.

    Only repositories seen before that date are included. A single linear model predicts
    ln(1 + commits) from exponentially weighted means of each repository's full history and a
    weekend indicator. It is trained on every earlier day in the log that has prior history; no data
    from ``forecast_date`` or later leaks into a forecast.
    """
    valid_hourly = drop_null_hours(hourly.where(col("name").isNotNull()))
    commits = greatest(F.sum("commit_count"), lit(0)).alias("commits")
    with temporary_stages(hourly.sparkSession) as stage_temp:
        daily = stage_temp(
            valid_hourly.groupBy("name", utc_date("date_hour").alias("day")).agg(
                commits
            )
        )
        examples = stage_temp(build_examples(daily, forecast_date)).withColumns(
            {"features": _build_features(), "label": log1p("actual_commits")}
        )

        train_df = examples.where(col("target") < forecast_date)
        test_df = examples.where(col("target") == forecast_date)
        if train_df.isEmpty():
            predictions = test_df.withColumn("prediction", col("usual"))
        else:
            model = LinearRegression(solver="normal", regParam=1e-3).fit(train_df)
            predictions = model.transform(test_df)
        clipped = least(greatest("prediction", lit(0.0)), lit(_MAX_LOG_VALUE))
        forecast = expm1(clipped).alias("predicted_commits")
        return stage(
            predictions.select("name", "previous_commits", "actual_commits", forecast)
        )


def _build_features() -> Column:
    """Build the feature vector from weighted means, active-day rate and weekend interactions."""
    long_term = col("usual")
    short_term = col("recent")
    active_rate = col("active")
    weekend = (weekday("target") >= _SATURDAY).cast("double")
    features = [
        long_term,
        sqrt(long_term),
        short_term,
        active_rate,
        weekend,
        weekend * long_term,
        weekend * active_rate,
    ]
    return array_to_vector(array(*features))


def build_examples(daily: DataFrame, forecast_date: date) -> DataFrame:
    """Return historical features and actual commits per repository and ``target`` day.

    The targets are ``forecast_date`` and every earlier day in the log. A repository has rows only
    for targets after its first active day.
    """
    prior_days = (
        daily.where(col("day") < forecast_date).agg(collect_set("day")).scalar()
    )
    targets = array_append(prior_days, lit(forecast_date))
    lag_days = datediff("target", "day")

    def explode_targets(df: DataFrame) -> DataFrame:
        df = df.withColumn("target", targets)
        return df.withColumn("target", explode("target")).where(lag_days >= 0)

    def sum_with_decay(value: Column, timescale: str) -> Column:
        return F.sum(
            when(lag_days > 0, value * F.pow(0.5, lag_days / HALF_LIVES[timescale]))
        )

    def get_lagged_commits(lag: int) -> Column:
        return null_to_zero(F.max(when(lag_days == lag, col("commits"))))

    # Means are taken over all days in the log, whether or not the repository was active.
    weight_totals = explode_targets(daily.select("day").distinct()).groupBy("target")
    weight_totals = weight_totals.agg(
        *(
            sum_with_decay(lit(1), timescale).alias(f"{timescale}_days")
            for timescale in HALF_LIVES
        )
    )
    # Repartition before exploding to shuffle each repository-day once instead of once per target.
    sums = (
        explode_targets(daily.repartition("name"))
        .groupBy("name", "target")
        .agg(
            get_lagged_commits(1).alias("previous_commits"),
            get_lagged_commits(0).alias("actual_commits"),
            sum_with_decay(lit(1), "usual").alias("active"),
            *(
                sum_with_decay(log1p("commits"), timescale).alias(timescale)
                for timescale in HALF_LIVES
            ),
        )
    )
    with_history = sums.where(col("active").isNotNull()).join(
        broadcast(weight_totals), "target"
    )
    denominators = {
        "active": "usual_days",
        **{timescale: f"{timescale}_days" for timescale in HALF_LIVES},
    }
    means = {
        name: null_to_zero(try_divide(name, days))
        for name, days in denominators.items()
    }
    return with_history.withColumns(means).drop(*denominators.values())
