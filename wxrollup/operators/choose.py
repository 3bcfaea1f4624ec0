"""Choosing one reply per location-day.

A location-day is often fetched many times (retries, reruns, all-day
polling) and archived rows may be identical copies sharing a response_id.
The chosen document is the accepted reply with the latest ``fetched_at``,
ties to the larger ``response_id``; copies are equal, so they never change
the choice.

The choice is a keyed ``max`` over a struct that leads with the ordering
fields. It is a plain aggregate, so Spark runs a partial aggregate in every
map task before the shuffle: a hot key (one location polled all day, or a
key holding a third of all rows) collapses to one row per task before it
is moved, and no task ever gathers a whole group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY_KEYS = ["location_id", "obs_date"]


def latest_per_key(df: DataFrame, payload: Sequence[str], keys: Sequence[str] = DAY_KEYS,
                   order: Sequence[str] = ("fetched_at", "response_id"),
                   latest: bool = True) -> DataFrame:
    """One row per ``keys``: the row with the greatest (or least) ``order``,
    carrying ``order`` and ``payload`` columns."""
    fields = list(order) + [c for c in payload if c not in order]
    pick = F.max if latest else F.min
    agg = df.groupBy(*keys).agg(pick(F.struct(*fields)).alias("__w"))
    return agg.select(*keys, *[F.col(f"__w.{c}").alias(c) for c in fields])


def chosen(classified: DataFrame, payload: Sequence[str], keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """The chosen document of every location-day with an accepted reply.

    ``classified`` is the output of :func:`wxrollup.operators.validate.classify`
    (or derived from it, e.g. with per-document statistics already computed,
    which keeps the shuffled rows small).

    Acceptance is applied inside the aggregate (``max`` over a struct that
    is null for rejected replies) rather than as a filter before it: a
    filter on ``reason`` would be pushed below the projection that decodes
    the body, and the decoder would then run twice per reply.
    """
    fields = ["fetched_at", "response_id"] + [c for c in payload if c not in ("fetched_at", "response_id")]
    pick = F.when(F.col("reason").isNull(), F.struct(*fields))
    agg = classified.groupBy(*keys).agg(F.max(pick).alias("__w")).where(F.col("__w").isNotNull())
    return agg.select(*keys, *[F.col(f"__w.{c}").alias(c) for c in fields])


def distinct_replies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per response_id. Copies are identical, so any one stands for
    all; project to the needed ``columns`` first so the shuffle stays small."""
    cols = ["response_id"] + [c for c in columns if c != "response_id"]
    return df.select(*cols).dropDuplicates(["response_id"])
