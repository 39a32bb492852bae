"""Batch processing of user requests for mean estimates."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from forgepulse.estimation.population import Population
from forgepulse.estimation.tolerance import (
    DEFAULT_PILOT_SIZE,
    SETTINGS,
    estimate_for_settings,
)
from forgepulse.functions.columns import ColumnOrName
from forgepulse.functions.draws import DEFAULT_SEED


class Source(NamedTuple):
    """A source table that requests can reference: its rows, numeric column and row key."""

    rows: DataFrame
    column: str
    row_key: Sequence[ColumnOrName]


def process_requests(
    requests: DataFrame, sources: Mapping[str, Source], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each request's validation ``status`` and, if 'ok', an estimate using its settings.

    Invalid requests are marked 'bad_column', 'bad_tolerance' or 'bad_pilot' without failing the
    batch. Identical settings are computed once, and all requests share the same three scans.
    """
    is_known_column = reduce(
        or_,
        [
            col("source_table").eqNullSafe(name)
            & col("target_col").eqNullSafe(source.column)
            for name, source in sources.items()
        ],
    )
    status = (
        when(~is_known_column, "bad_column")
        .when(~coalesce(col("tolerance").between(0, 1), lit(False)), "bad_tolerance")
        .when(col("init_sample_size") < 1, "bad_pilot")
        .otherwise("ok")
    )
    target_tolerance = when(col("use_all_data"), 0.0).otherwise(col("tolerance"))
    requests_with_status = requests.select(
        "request_id",
        "source_table",
        status.alias("status"),
        when(status == "ok", target_tolerance).alias("target_tolerance"),
        coalesce("init_sample_size", lit(DEFAULT_PILOT_SIZE)).alias(
            "expected_pilot_size"
        ),
    )
    valid_requests = requests_with_status.where(col("status") == "ok")
    estimates = estimate_for_settings(_union_sources(sources, seed), valid_requests)
    return requests_with_status.join(
        estimates, ["source_table", *SETTINGS], "left"
    ).select(
        "request_id",
        "status",
        "population_size",
        "outcome",
        "pilot_size",
        "pilot_tol",
        "sample_mean",
        "sample_size",
        "theoretical_tol",
        "used_all_data",
    )


def _union_sources(sources: Mapping[str, Source], seed: int) -> Population:
    """Union all sources into a single population grouped by source table."""
    source_dfs = [
        source.rows.select(
            lit(name).alias("source_table"),
            col(source.column).cast("double").alias("value"),
            xxhash64(*source.row_key).alias("row_key"),
        )
        for name, source in sources.items()
    ]
    by_source = {"source_table": "source_table"}
    return Population(
        reduce(DataFrame.union, source_dfs), "value", by_source, ["row_key"], seed
    )
