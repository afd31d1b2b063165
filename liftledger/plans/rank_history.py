"""Persisted time series of Mann-Whitney test results, updated incrementally for each new cohort."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, xxhash64

from liftledger.columns import ACQUISITION_DATE, ARM, EXPERIMENT, VALUE, VARIANT_KEYS
from liftledger.operators.rank_gains import (
    GAINS,
    compute_new_rank_increments,
    mann_whitney_from_increments,
    compute_rank_increments,
)
from liftledger.scaling import checkpoint, union_all
from liftledger.sources.merge_table import MergeStore, MergeTable

log = logging.getLogger(__name__)

# An incremental update compares every row with each new cohort. Above this many cohorts, a single
# sort is cheaper.
MAX_INCREMENTAL_COHORTS = 7

_CHECKSUM_SCHEMA = {
    EXPERIMENT: "bigint",
    ARM: "bigint",
    ACQUISITION_DATE: "date",
    "n": "bigint",
    "digest": "string",
}


class RankHistory:
    """Stores each cohort's rank test increments and a checksum of its input values."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = MergeStore(spark, path)
        self._cells = MergeTable(self._store, "cohorts", _CHECKSUM_SCHEMA)
        self._gains = MergeTable(self._store, "gains", GAINS)

    def read(self) -> DataFrame:
        """Return the equivalent of ``mann_whitney_over_time`` as of the last update."""
        return mann_whitney_from_increments(self._cells.read(), self._gains.read())

    def update(self, df: DataFrame) -> dict[int, date]:
        """Update from the full set of analysis rows; return each experiment's first recomputed date.

        Recomputation starts at the earliest added, removed or modified cohort, or at the start of
        the experiment if its arms changed. Unchanged experiments only have their checksums computed.
        """
        digest = (
            F.sum(xxhash64(VALUE).cast("decimal(20)")).cast("string").alias("digest")
        )
        checksums = checkpoint(
            df.groupBy(*VARIANT_KEYS, ACQUISITION_DATE).agg(
                count("*").alias("n"), digest
            )
        )
        current = set(checksums.collect())
        if not (
            start_dates := _earliest_changed_dates(
                set(self._cells.read().collect()), current
            )
        ):
            return start_dates

        cohorts = {(row[EXPERIMENT], row[ACQUISITION_DATE]) for row in current}
        recompute_counts = Counter(
            exp_id
            for exp_id, day in cohorts
            if day >= start_dates.get(exp_id, date.max)
        )
        ids_with_history = {
            exp_id for exp_id, day in cohorts if day < start_dates.get(exp_id, date.min)
        }
        incremental_ids = [
            exp_id
            for exp_id in ids_with_history
            if 0 < recompute_counts[exp_id] <= MAX_INCREMENTAL_COHORTS
        ]
        is_new = _since_dates_predicate(start_dates)
        increments = [self._gains.read().filter(~is_new)]
        if incremental_ids:
            increments.append(
                compute_new_rank_increments(
                    df.filter(col(EXPERIMENT).isin(incremental_ids)), is_new, checksums
                )
            )
        if rebuild_ids := [
            exp_id for exp_id in recompute_counts if exp_id not in incremental_ids
        ]:
            increments.append(
                compute_rank_increments(
                    df.filter(col(EXPERIMENT).isin(rebuild_ids))
                ).filter(is_new)
            )
        tables = {self._cells: checksums, self._gains: union_all(increments)}
        self._store.merge((self._store.last_batch() or 0) + 1, {}, tables)
        log.info(
            "Worked out %d of %d cohorts of the rank test",
            recompute_counts.total(),
            len(cohorts),
        )
        return start_dates


def _earliest_changed_dates(stored: set[Row], current: set[Row]) -> dict[int, date]:
    def get_variant_keys(rows: Collection[Row]) -> set[tuple[int, int]]:
        return {(row[EXPERIMENT], row[ARM]) for row in rows}

    ids_with_changed_arms = {
        exp_id for exp_id, _ in get_variant_keys(stored) ^ get_variant_keys(current)
    }
    changed = (stored ^ current) | {
        row for row in current if row[EXPERIMENT] in ids_with_changed_arms
    }
    latest_first = sorted(changed, key=lambda row: row[ACQUISITION_DATE], reverse=True)
    return {row[EXPERIMENT]: row[ACQUISITION_DATE] for row in latest_first}


def _since_dates_predicate(start_dates: Mapping[int, date]) -> Column:
    conditions = (
        f"{EXPERIMENT} = {exp_id} AND {ACQUISITION_DATE} >= DATE'{day}'"
        for exp_id, day in start_dates.items()
    )
    return expr(" OR ".join(conditions))
