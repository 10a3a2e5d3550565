"""Current state from a change log: the newest entries per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_values(updates: DataFrame, key: list[str], order: list[str] | str, mode: str = "one",
                  scope: list[str] = (), maxima_from: DataFrame | None = None,
                  repeat: bool = True) -> DataFrame:
    """Newest entries of a change log.

    * ``one``: the single newest row per ``key``, by the ``order`` columns
      (later columns break ties; the remaining columns break any tie left).
    * ``ties``: every row of a key carrying the key's newest ``order`` value.
    * ``block``: every row whose ``order`` value is the newest value of *any*
      key within its ``scope``, once per key whose newest value it is (or
      once, with ``repeat=False``).

    ``maxima_from`` takes the newest values from another frame (for example
    all calls, failed ones included) while returning rows of ``updates``.

    All modes are aggregations rather than windows, so they combine
    map-side; ``block`` counts keys per value and repeats rows that many
    times instead of pairing every row with every key.
    """
    order = [order] if isinstance(order, str) else list(order)
    if mode == "one":
        rest = [c for c in updates.columns if c not in key and c not in order]
        newest = updates.groupBy(*key).agg(F.max(F.struct(*order, *rest)).alias("_v"))
        return newest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in order + rest]) \
                     .select(*updates.columns)
    if len(order) != 1:
        raise ValueError(f"mode {mode!r} orders by one column")
    o = order[0]
    source = updates if maxima_from is None else maxima_from
    maxima = source.groupBy(*key).agg(F.max(o).alias(o))
    if mode == "ties":
        return updates.join(maxima, [*key, o], "left_semi")
    if mode == "block":
        if not repeat:
            return updates.join(maxima.select(*scope, o).distinct(), [*scope, o], "left_semi")
        per_value = maxima.groupBy(*scope, o).agg(F.count(F.lit(1)).alias("_keys"))
        return (updates.join(per_value, [*scope, o])
                .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_keys").cast("int"))))
                .drop("_keys", "_copy"))
    raise ValueError(f"unknown mode {mode!r}")
