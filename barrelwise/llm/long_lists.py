"""Lists that may hold a large share of all rows, compared in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def by_run(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows of equal ``keys`` side by side in one partition; rows cost far more than their bytes suggest."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, *keys).sortWithinPartitions(*keys)


def runs(batches: Iterator[pd.DataFrame], keys: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Rows of equal ``keys``, which follow each other in the input."""
    keys, held = list(keys), None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        values = held[keys].to_numpy()
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        for a, b in zip(np.append(0, cuts), cuts):
            yield held.iloc[a:b]
        held = held.iloc[cuts[-1]:] if len(cuts) else held
    if held is not None and len(held):
        yield held


def meetings(members: DataFrame, keys: Sequence[str], node: str, size: int) -> DataFrame:
    """Blocks in which all members of a list meet that are not yet in one group.

    ``members`` has ``keys`` of its list, ``node`` and ``component``.  Most members of a list are usually in its
    largest group and need not meet each other; only those ``apart`` from it meet all others.  A block
    (``keys``, ``share``, ``other``) holds up to about ``size`` of each.  Lists of one group give no rows.
    """
    groups = members.groupBy(*keys, "component").count().groupBy(*keys).agg(
        F.max(F.struct("count", "component")).alias("main"), F.sum("count").alias("length"))
    split = groups.filter(F.col("length") > F.col("main.count")).select(
        *keys, F.col("main.component").alias("main"), F.ceil(F.col("length") / size).alias("shares"),
        F.ceil((F.col("length") - F.col("main.count")) / size).alias("others"))
    rows = members.join(split, list(keys))

    def dealt(number: str, seed: int):
        return F.pmod(F.xxhash64(node, F.lit(seed)), number)

    def each(number: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(number) - 1))

    every = rows.select(*members.columns, dealt("shares", 0).alias("share"), each("others").alias("other"),
                        F.lit(False).alias("apart"))
    apart = rows.filter("component <> main").select(
        *members.columns, each("shares").alias("share"), dealt("others", 1).alias("other"), F.lit(True).alias("apart"))
    return by_run(every.union(apart), *keys, "share", "other")
