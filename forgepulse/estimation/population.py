"""Populations for mean estimation, and a sampler that samples all their groups at once."""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from functools import cached_property, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from forgepulse.errors import MissingColumnError
from forgepulse.estimation.sampling import (
    PROBABILITY_COL,
    GROUP_SIZE_COL,
    sampling_fraction,
    draw_by_group,
)
from forgepulse.functions.columns import ColumnOrName, as_column, null_to_zero
from forgepulse.functions.draws import DEFAULT_SEED, seeded_row_hash, uniform
from forgepulse.functions.precision import achieved_tolerance, moments
from forgepulse.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    get_hot_keys,
    null_safe_join,
)
from forgepulse.sources.scratch import cached, checkpoint, stage

# Sample summary schema: size, mean, achieved tolerance and per-row inclusion probability.
SAMPLE_TYPE = "struct<size: bigint, mean: double, tol: double, chance: double>"

DRAW_NUMBER_COL = "_draw_no"

# Samples of up to this many values per group share a single table scan.
RESERVE_SIZE = 50_000

# Draws are multiples of 2^-53, so after this many halvings of [0, 1) the lowest bucket holds only 0.
_LOWEST_BAND = 54


class Population:
    """A numeric column, optionally grouped, prepared for sampling.

    Args:
        rows: Input DataFrame. It is scanned for the totals and again for the samples, so
            materialize it first if it is expensive to compute.
        value_col: Column to average. Nulls are ignored.
        by: Mapping of output names to grouping columns or expressions. Null forms its own group.
        row_key: Columns that uniquely identify a row. Sampling is deterministic for the same keys
            and seed. If omitted, rows are assigned IDs and staged in the shared directory.
        seed: Random seed for sampling.
    """

    def __init__(
        self,
        rows: DataFrame,
        value_col: ColumnOrName,
        by: Mapping[str, ColumnOrName] | None = None,
        row_key: Sequence[ColumnOrName] = (),
        seed: int = DEFAULT_SEED,
    ) -> None:
        self.groups = list(by or {})

        row_hash = seeded_row_hash(seed, *(row_key or [monotonically_increasing_id()]))
        rows = _with_columns(
            rows, {**(by or {}), "_value": value_col, "_ticket": row_hash}
        )
        value_type = rows.schema["_value"].dataType
        if not isinstance(value_type, NumericType):
            raise TypeError(f"A mean needs numbers, not {value_type.simpleString()}")
        self._rows = rows if row_key else stage(rows)

    @cached_property
    def totals(self) -> DataFrame:
        """One row per group, with statistics over all its values in the ``population`` struct."""
        all_rows = self._rows.withColumn(PROBABILITY_COL, lit(1.0))
        return checkpoint(_summarise_samples(all_rows, self.groups, "population"))

    @property
    def values(self) -> DataFrame:
        """Rows with a non-null ``_value``, including the ``_ticket`` hash used for sampling."""
        return self._rows.where(col("_value").isNotNull())

    def rows_of(self, samples: DataFrame) -> DataFrame:
        """Return the rows of one sample per group, joined with the columns of ``samples``.

        ``samples`` provides each group's ``GROUP_SIZE_COL`` and the ``PROBABILITY_COL`` and
        ``DRAW_NUMBER_COL`` used to draw its sample.
        """
        sample_dfs = []
        for (draw_number,) in samples.select(DRAW_NUMBER_COL).distinct().collect() or [
            (0,)
        ]:
            fraction = when(col(DRAW_NUMBER_COL) == draw_number, col(PROBABILITY_COL))
            sample_dfs.append(
                self.draw(samples.withColumn(PROBABILITY_COL, fraction), draw_number)
            )
        sampled = reduce(DataFrame.union, sample_dfs)
        return sampled.drop(
            "_value",
            "_ticket",
            "_draw",
            GROUP_SIZE_COL,
            PROBABILITY_COL,
            DRAW_NUMBER_COL,
        )

    def draw(self, fractions: DataFrame, draw_number: int) -> DataFrame:
        """Scan the table for rows whose ``_draw`` is below their group's sampling fraction."""
        values = self.values.withColumn("_draw", uniform("_ticket", draw_number))
        return draw_by_group(values, fractions, self.groups, col("_draw"))


class Sampler(ExitStack):
    """Context manager for drawing samples numbered 1 to ``draws`` from a population.

    A single scan caches every value that a sample of up to ``RESERVE_SIZE`` could include in any
    draw. Samples from this cache are identical to those from a full scan; only larger samples
    rescan the table. If there are too many groups to broadcast, the cache is repartitioned by group
    once, so individual draws do not shuffle it again.
    """

    def __init__(self, population: Population, draws: int) -> None:
        super().__init__()
        self._population = population
        self._groups = population.groups
        self._draws = draws

    def with_sample(
        self,
        specs: DataFrame,
        output_col: str,
        expected_size: Column,
        draw_number: int,
        setting_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Draw a sample for every row of ``specs`` at once and add its summary as ``output_col``.

        Each spec is a materialized row of ``totals``, optionally with extra columns. If a group has
        multiple specs, ``setting_cols`` distinguishes them. Specs with a null ``expected_size`` are
        not sampled. A sample that covers its entire group reuses the totals; if all samples do, the
        table is not scanned.
        """
        fraction = when(
            expected_size.isNotNull(),
            sampling_fraction(expected_size, "population.size"),
        )
        specs = specs.withColumn(PROBABILITY_COL, fraction)
        is_partial = col(PROBABILITY_COL) < 1
        population_stats = when(~is_partial, col("population"))
        max_size = specs.where(is_partial).agg(F.max(expected_size)).first()[0]
        if max_size is None:
            return specs.withColumn(output_col, population_stats).drop(PROBABILITY_COL)

        key_cols = [*self._groups, *setting_cols]
        fractions = specs.select(
            *key_cols,
            col("population.size").alias(GROUP_SIZE_COL),
            when(is_partial, col(PROBABILITY_COL)).alias(PROBABILITY_COL),
        )
        use_cache = max_size <= RESERVE_SIZE and 1 <= draw_number <= self._draws
        draw_fn = self.draw if use_cache else self._population.draw
        if setting_cols:
            max_fractions = fractions.groupBy(*self._groups).agg(
                F.max(GROUP_SIZE_COL).alias(GROUP_SIZE_COL),
                F.max(PROBABILITY_COL).alias(PROBABILITY_COL),
            )
            candidates = draw_fn(max_fractions, draw_number).select(
                *self._groups, "_value", "_draw"
            )
            sampled = _join_draws_to_cases(
                candidates, fractions.dropna(subset=PROBABILITY_COL), self._groups
            )
        else:
            sampled = draw_fn(fractions, draw_number)
        sample_stats = when(
            is_partial, coalesce(output_col, empty_sample(col(PROBABILITY_COL)))
        )
        joined = null_safe_join(
            specs, _summarise_samples(sampled, key_cols, output_col), key_cols, "left"
        )
        return checkpoint(
            joined.withColumn(
                output_col, coalesce(population_stats, sample_stats)
            ).drop(PROBABILITY_COL)
        )

    def draw(self, fractions: DataFrame, draw_number: int) -> DataFrame:
        """Draw a sample that the cache covers, like ``Population.draw`` but without other columns."""
        values = self._reserve.withColumn("_draw", uniform("_ticket", draw_number))
        active_groups = fractions.where(col(PROBABILITY_COL).isNotNull())
        if self._groups:
            keyed = active_groups.select("*", self._group())
            joined = values.join(
                broadcast(keyed) if self._has_few_groups else keyed, "_group"
            )
        else:
            joined = null_safe_join(values, active_groups, [])
        return joined.where(col("_draw") < col(PROBABILITY_COL))

    @cached_property
    def _has_few_groups(self) -> bool:
        return not self._groups or fits_broadcast(self._population.totals)

    @cached_property
    def _reserve(self) -> DataFrame:
        size = col("population.size").alias(GROUP_SIZE_COL)
        sizes = self._population.totals.select(*self._groups, size)
        if self._groups:
            sizes = (
                broadcast(sizes)
                if self._has_few_groups
                else get_hot_keys(sizes, GROUP_SIZE_COL)
            )
        draws = [
            uniform("_ticket", draw_number) for draw_number in range(1, self._draws + 1)
        ]
        # Groups missing from sizes get a sampling fraction of 1, so all their values are kept.
        values = null_safe_join(self._population.values, sizes, self._groups, "left")
        values = values.where(
            array_min(array(*draws)) < sampling_fraction(RESERVE_SIZE, GROUP_SIZE_COL)
        )
        candidates = values.select(
            "_value", "_ticket", *([self._group()] if self._groups else [])
        )
        if self._has_few_groups:
            return self.enter_context(cached(candidates))
        num_partitions = int(
            candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        candidates = self.enter_context(
            cached(candidates.repartition(num_partitions, "_group"))
        )
        # Materialize the cache; the planner does not know its partitioning until it is computed.
        candidates.count()
        return candidates

    def _group(self) -> Column:
        """Pack the grouping columns into a struct to use as a null-safe join key."""
        return struct(*self._groups).alias("_group")


def empty_sample(fraction: Column) -> Column:
    """Return the summary struct for an empty sample."""
    return struct(lit(0), lit(None), lit(None), fraction).cast(SAMPLE_TYPE)


def _with_columns(rows: DataFrame, columns: Mapping[str, ColumnOrName]) -> DataFrame:
    try:
        return rows.withColumns(
            {name: as_column(column) for name, column in columns.items()}
        )
    except AnalysisException as error:
        if (error.getCondition() or "").startswith(
            ("UNRESOLVED_COLUMN", "FIELD_NOT_FOUND")
        ):
            raise MissingColumnError(error.getMessage()) from error
        raise


def _summarise_samples(
    sampled: DataFrame, key_cols: Sequence[str], output_col: str
) -> DataFrame:
    size, mean, std = moments(col("_value").cast("double"))
    summary = struct(
        size,
        mean,
        achieved_tolerance(size, mean, std),
        null_to_zero(F.max(PROBABILITY_COL)),
    )
    return sampled.groupBy(*key_cols).agg(summary.cast(SAMPLE_TYPE).alias(output_col))


def _join_draws_to_cases(
    candidates: DataFrame, fractions: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Join each row to the sample specs in its group whose fraction exceeds the row's draw.

    The join key includes a log2 bucket of [0, 1), so each spec matches at most about twice as many
    rows as it samples, instead of every row in the group.
    """

    def log2_bucket(col_name: str) -> Column:
        return least(floor(-log2(col_name)), lit(_LOWEST_BAND))

    spec_buckets = fractions.withColumn(
        "_band", explode(sequence(log2_bucket(PROBABILITY_COL), lit(_LOWEST_BAND)))
    )
    bucketed_rows = candidates.withColumn("_band", log2_bucket("_draw"))
    joined = null_safe_join(
        bucketed_rows, broadcast_if_small(spec_buckets), [*groups, "_band"]
    )
    return joined.where(col("_draw") < col(PROBABILITY_COL))
