"""Choosing one capture or one row among repeats, on narrow rows.

Bodies are parsed map-side first; only the extracted fields travel through the shuffle that picks
the winner. Copies of a capture share its ``capture_id`` and are identical, so any tie among them
is harmless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REQUEST = ["url", "request_body"]


def keep_first_good(df: DataFrame, element: str | None = None) -> DataFrame:
    """Keep the rows that come from each request's first good capture.

    ``df`` holds rows extracted from good captures (status 200, body present), each carrying
    ``url``, ``request_body``, ``attempt``, ``fetched_at`` and ``capture_id``. A request is
    (url, request_body), a NULL body matching NULL. The winner is the lowest attempt, then the
    earliest fetched_at, then the lowest capture_id. When ``element`` names a position column
    (several rows per capture), one copy of each element survives.
    """
    # Copies of a capture are identical: collapse them first. The de-duplication aggregates
    # map-side, so even a capture copied into a third of all rows reaches the window once per task.
    keys = ["capture_id"] + ([element] if element else [])
    df = df.dropDuplicates(keys)
    order = F.struct("attempt", "fetched_at", "capture_id")
    by_request = Window.partitionBy(*REQUEST)
    out = df.withColumn("_winner", F.min(order).over(by_request)).where(F.col("_winner") == order)
    return out.drop("_winner")


def pick_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple.

    Written as a grouped ``min_by`` so that repeats are combined map-side before the shuffle,
    which keeps a hot key (a viral post crawled many times) from flooding one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), order_struct).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])
