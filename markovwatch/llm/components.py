"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .groups import with_least
from .stages import remove_stage, write_stage


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Maps every linked node to the smallest node that it can reach: ``node``, ``root``.

    ``links`` has two columns of comparable ids, in either order and with any
    repeats. Larger and smaller neighbours are linked to their minimum in turn
    until nothing changes, which takes a number of steps that grows with the
    logarithm of the longest chain. The links of a node are dealt over several
    tasks, however many it has. Nodes without links are not in the result.
    """
    a, b = (F.col(c) for c in links.columns)
    stage, path = write_stage(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links")
    state = _state(stage)
    while state[0]:
        ways = stage.union(stage.select("root", "node"))
        larger = (with_least(ways, F.col("node"), F.col("root"), "low").where(F.col("root") > F.col("node"))
                  .select(F.col("root").alias("node"), F.least("node", "low").alias("root")).distinct())
        known = with_least(larger, F.col("node"), F.col("root"), "low")
        smaller = known.where(F.col("root") != F.col("low")).select(F.col("root").alias("node"), F.col("low").alias("root"))
        smallest = known.where(F.col("root") == F.col("low")).select("node", "root")
        after, after_path = write_stage(smaller.union(smallest).distinct(), "links")
        remove_stage(stage.sparkSession, path)
        before, state = state, _state(after)
        stage, path = after, after_path
        if state == before:
            break
    return stage
