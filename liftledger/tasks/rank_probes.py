"""Map-side rank comparisons of rows against the broadcast sorted values of a few new cohorts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

_COMPARISON_KEYS = ["experiment_number", "experiment_group", "day"]


def build_sorted_samples(
    counts: pa.Table,
) -> dict[tuple, tuple[np.ndarray, np.ndarray]]:
    """Return sorted distinct values and prefix sums of their counts by comparison, day and side."""
    groups = (
        counts.to_pandas()
        .sort_values("value")
        .groupby([*_COMPARISON_KEYS, "in_baseline"])
    )
    return {
        key: (sample["value"].to_numpy(), np.append(0.0, sample["count"].cumsum()))
        for key, sample in groups
    }


def u_gains(
    samples: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield daily U increments by pairing each sample with the other side's rows up to its day."""
    u_deltas = Counter()
    for batch in batches:
        experiments, arms, days, baseline_mask, values = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in (*_COMPARISON_KEYS, "in_baseline", "value")
        )
        for (experiment, arm, day, in_baseline), (
            sorted_values,
            cum_counts,
        ) in samples.value.items():
            # Count a same-day pair only once, from its baseline row.
            opposite_mask = (
                ~baseline_mask & (days < day)
                if in_baseline
                else baseline_mask & (days <= day)
            )
            probe_values = values[
                opposite_mask & (experiments == experiment) & (arms == arm)
            ]
            n_below, n_at_or_below = (
                cum_counts[sorted_values.searchsorted(probe_values, side)]
                for side in ("left", "right")
            )
            probe_u = (n_below + n_at_or_below).sum() / 2
            u_deltas[experiment, arm, day] += (
                len(probe_values) * cum_counts[-1] - probe_u if in_baseline else probe_u
            )
    if u_deltas:
        columns = [
            *np.array([*u_deltas], np.int64).T,
            np.array([*u_deltas.values()], float),
        ]
        yield pa.record_batch(columns, [*_COMPARISON_KEYS, "u"])
