"""Groups of linked rows, and pairing of large groups in blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.session import checkpoint_root


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` (the smallest id reachable) for each id that ``links`` (``a``, ``b``) names.

    Every round hangs the larger neighbours of each row below its smallest neighbour,
    then the smaller ones too, until each component is a star around its smallest id.
    A row with very many neighbours is combined before it moves, and its join can be split.
    """
    checkpoint_root(links.sparkSession)
    star = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    state = lambda: star.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = state()
    while True:
        both = star.union(star.select("b", "a"))
        least = both.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
        low = F.least("hub", "low")
        large = both.join(least, F.col("a") == F.col("hub")).where("b > a").select(F.col("b").alias("a"), low.alias("b")).distinct()
        least = large.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
        small = large.join(least, F.col("a") == F.col("hub")).select(F.explode(F.array("hub", "b")).alias("a"), F.col("low").alias("b"))
        star = small.where("a > b").distinct().checkpoint()
        now = state()
        if now == before:
            return star.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(star.select("b", "b").distinct())
        before = now


def in_blocks(members: DataFrame, key: list[str], row: str, limit: int) -> DataFrame:
    """Give each row of a group the pairs of blocks (``left``, ``right``) in which it must be compared.

    A group of up to ``limit`` rows is one block, compared with itself. A larger one is
    cut into blocks by a hash of ``row``, and every two blocks meet in a task of their own,
    so no task holds more than about twice ``limit`` rows of a group.
    """
    sizes = members.groupBy(*key).agg(F.ceil(F.count("*") / limit).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64(row), F.col("blocks")).cast("int")
    met = members.join(sizes, key).withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.select(*members.columns, "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
