"""Sample documents so that their words match target shares by source, language and topic.

Iterative proportional fitting: words are summed for each combination of the columns,
and the sums are scaled to the target shares of one column after the other until all
fit. The scale of a combination is the weight of its documents. Weights are scaled to
the wanted size of the sample and cut off at 1, and then are the probabilities to keep a
document. So a combination too rare for its target is kept whole and falls short of it,
while the others keep their shares among each other.

Only DataFrame functions are used. Null values are a category of their own. Null and
blank texts have no words: they don't count in the fit and share the probability of
their combination, or are kept if all its texts are blank. The draw depends on the id
alone, so rows that repeat an id and fall in one combination stay or go together.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.llm.storage import broadcast_if_small, written

log = logging.getLogger(__name__)

# A topic is the first one of which a text holds a phrase.
TOPICS = {
    "licensed": ("Licensed under", "licensed under", "License.", "All rights reserved"),
    "table": (" | ",),
    "contact": ("@", "://", "+1 ("),
}
# Shares by category, or the power of a category's present share that its target follows: 1 keeps it, 0 makes all equal.
TARGETS: dict[str, dict[str, float] | float] = {"source": 0.8, "lang": 0.8, "topic": {"table": 0.01}}
# Share of all words that a sample for training keeps.
SAMPLE_RATE = 0.75
# Fitting ends when the shares of a column are off their targets by no more than this part of them.
TOLERANCE = 0.001
ROUNDS = 5  # between two looks at how well the shares fit


def topic_of(text: Column) -> Column:
    """The topic of a text by the phrases it holds; prose if it holds none."""
    topic = F.lit("prose")
    for name, phrases in reversed(TOPICS.items()):
        holds = F.lit(False)
        for phrase in phrases:
            holds |= F.contains(text, F.lit(phrase))
        topic = F.when(holds, name).otherwise(topic)
    return topic


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def rake(cells: DataFrame, targets: dict[str, dict[str, float] | float], tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``weight`` to ``cells``, a small written table of ``words`` by the columns of ``targets``.

    Of the words times weights, each category then has its target share. Categories that
    a dictionary of shares doesn't list divide what it leaves over as they do now. Targets
    that contradict each other are fitted until more rounds hardly help, and logged.
    """
    of = lambda name, what: F.sum(what).over(Window.partitionBy(name))
    total, n = cells.agg(F.sum("words"), F.count("*")).first()
    total = total or 1
    # A table that is counted to be small is fitted in one task, without a shuffle for every column and round.
    together = (lambda df: df.coalesce(1)) if n <= 100_000 else (lambda df: df)
    fitted = together(cells).withColumn("weight", F.lit(1.0))
    goals = {}
    for name, target in targets.items():
        share = of(name, "words") / total
        if isinstance(target, dict):
            listed = F.coalesce(F.col(name).isin(*target), F.lit(False))
            free = cells.where(~listed).agg(F.sum("words")).first()[0] or 1
            given = F.lit(0.0)
            for category, value in target.items():
                given = F.when(F.col(name) == category, value).otherwise(given)
            goal = F.when(listed, given).otherwise(share * total / free * max(0.0, 1 - sum(target.values())))
        else:
            goal = F.pow(share, F.lit(target))
        goals[name] = f"_goal_{name}"
        fitted = fitted.withColumn(goals[name], goal)
    # What each category was last multiplied by: the same for all of a column once its shares fit.
    steps = {name: f"_step_{name}" for name in targets}
    spread = [F.max(step) / F.min(F.when(F.col(step) > 0, F.col(step))) - 1 for step in steps.values()]
    off = math.inf
    while off > tolerance:
        for _ in range(ROUNDS):
            for name, goal in goals.items():
                now = of(name, F.col("words") * F.col("weight"))
                fitted = fitted.withColumn(steps[name], F.when(now > 0, F.col(goal) / now))
                fitted = fitted.withColumn("weight", F.col("weight") * F.coalesce(steps[name], F.lit(1.0)))
        fitted = together(written(fitted, "mix-weights"))
        before, off = off, max((x for x in fitted.agg(*spread).first() if x is not None), default=0.0)
        if off > tolerance and off > 0.99 * before:
            log.warning("targets of %s contradict each other: shares stay up to %.2g%% off", ", ".join(targets), 100 * off)
            break
    return fitted.drop(*goals.values(), *steps.values())


def sample_scale(weights: DataFrame, rate: float | None) -> float:
    """What to multiply ``weight`` by, so that with 1 as the limit the share ``rate`` of all ``words`` is expected to be kept."""
    weighted = F.col("words") * F.col("weight")
    words, rest, largest = weights.where("words > 0").agg(F.sum("words"), F.sum(weighted), F.max("weight")).first()
    if not rest:
        return 1.0
    if rate is None:
        return 1 / largest
    wanted, whole, scale = rate * words, 0, rate * words / rest
    while True:
        # What combinations kept whole can't give, the others make up for.
        full = F.col("weight") * scale >= 1
        now, rest = weights.agg(F.sum(F.when(full, F.col("words"))), F.sum(F.when(~full, weighted))).first()
        if not rest or (now or 0) <= whole:
            return scale
        whole, scale = now, max(scale, (wanted - now) / rest)


def with_mix(docs: DataFrame, targets: dict[str, dict[str, float] | float] = TARGETS, seed: int = 11, rate: float | None = None) -> DataFrame:
    """``docs`` with ``_mix``: topic, words, probability, and whether the document is kept.

    ``rate`` is the share of all words to keep. Without it the sample is the largest one
    that meets every target in full, which a single rare category can make very small.
    """
    categories = {name: topic_of(F.col("text")) if name == "topic" else F.col(name).cast("string") for name in targets}
    words = count_words(F.col("text"))
    cells = docs.select(words.alias("words"), *(c.alias(name) for name, c in categories.items())).groupBy(*targets).agg(F.sum("words").alias("words"))
    weights = rake(written(cells, "mix-cells"), targets)
    chance = F.when(F.col("words") > 0, F.least(F.lit(1.0), F.col("weight") * sample_scale(weights, rate))).otherwise(1.0)
    weights = written(weights.select(F.struct(*targets).alias("_cell"), chance.alias("_chance")), "mix-chances")
    found = docs.withColumn("_key", F.struct(*(c.alias(name) for name, c in categories.items())))
    found = found.join(broadcast_if_small(weights), F.col("_key").eqNullSafe(F.col("_cell")), "left")
    drawn = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    mix = F.struct(
        (F.col("_key")["topic"] if "topic" in targets else F.lit(None).cast("string")).alias("topic"),
        words.alias("words"), F.col("_chance").alias("probability"), (drawn < F.col("_chance")).alias("kept"),
    )
    return found.withColumn("_mix", mix).drop("_key", "_cell", "_chance")
