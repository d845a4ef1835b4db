"""Bounded samples of labelled rows, for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_class(rows: DataFrame, key: str, label: str, most: int) -> list:
    """About ``most`` rows of each label value at most (all where there are fewer),
    chosen by a hash of the key, so the same rows come out every time. Rows with a null
    label are left out. Collects the rows: keep ``most`` times the number of labels small.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = rows.groupBy(label).count().collect()
    if not counts:
        return []
    spread = 1 << 30
    shares = F.create_map(*[F.lit(x) for r in counts for x in (r[label], min(spread, spread * most // r["count"]))])
    chosen = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(spread)) < F.element_at(shares, F.col(label))
    return rows.where(chosen).limit(2 * most * len(counts)).collect()
