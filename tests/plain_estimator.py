"""Pure-Python reference implementations of the estimators, applied to one group at a time.

A group is a list of ``(value, draws)``, where ``draws[n]`` is the row's random number in draw n.
"""

import math
import statistics
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit

from forgepulse.functions.draws import DEFAULT_SEED, seeded_row_hash, uniform
from tests.compare import collect_tuples

Group = list[tuple[float, list[float]]]


class Sample(NamedTuple):
    size: int
    mean: float | None
    tol: float | None


def group_rows(
    df: DataFrame, value_col: str, row_key: list, by=None
) -> dict[object, Group]:
    draws = array(
        *(uniform(seeded_row_hash(DEFAULT_SEED, *row_key), n) for n in range(11))
    )
    groups = defaultdict(list)
    draws_df = df.select(lit(0) if by is None else by, value_col, draws).toDF(
        "by", "value", "draws"
    )
    for group_key, value, row_draws in collect_tuples(draws_df):
        groups[group_key] += [] if value is None else [(value, row_draws)]
    return groups


def summarize_sample(values: list[float]) -> Sample:
    mean = statistics.fmean(values) if values else None
    if len(values) < 2 or mean == 0:
        return Sample(len(values), mean, None)
    half_width = 1.96 * statistics.stdev(values) / math.sqrt(len(values))
    return Sample(len(values), mean, half_width / abs(mean))


def draw(group: Group, expected_size: float, draw_no: int) -> Sample:
    return summarize_sample(
        [value for value, draws in group if draws[draw_no] < expected_size / len(group)]
    )


def estimate(group: Group, tolerance: float, pilot_size: int) -> dict:
    pilot = resample = Sample(None, None, None)
    outcome = "exact_forced"
    if tolerance > 0:
        pilot = draw(group, pilot_size, 1)
        required_size = (
            math.inf if pilot.tol is None else pilot.size * (pilot.tol / tolerance) ** 2
        )
        if pilot.tol is not None and pilot.tol <= tolerance:
            outcome = "pilot"
        elif required_size >= len(group):
            outcome = "exact_size"
        else:
            resample = draw(group, required_size, 2)
            meets_tolerance = resample.tol is not None and resample.tol <= tolerance
            outcome = "resample" if meets_tolerance else "exact_miss"
    exact = summarize_sample([value for value, _ in group])._replace(tol=0.0)
    accepted = {"pilot": pilot, "resample": resample}.get(outcome, exact)
    return {
        "outcome": outcome,
        "population_size": len(group),
        "pilot_size": pilot.size,
        "pilot_tol": pilot.tol,
        "resample_tol": resample.tol,
        "sample_size": accepted.size,
        "sample_mean": accepted.mean,
        "theoretical_tol": accepted.tol,
        "used_all_data": accepted is exact,
    }


def estimate_iteratively(
    group: Group, tolerance: float, sample_size: float, max_draws: int
) -> list[Sample]:
    samples = []
    for draw_no in range(1, max_draws + 1):
        sample = draw(
            group, sample_size if draw_no < max_draws else len(group), draw_no
        )
        samples.append(sample)
        if sample.size == len(group) or (
            sample.tol is not None and sample.tol <= tolerance
        ):
            break
        sample_size = (
            len(group)
            if sample.tol is None
            else sample.size * (sample.tol / tolerance) ** 2
        )
    return samples
