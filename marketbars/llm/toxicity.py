"""Toxicity scores from boosted trees over dense features, calibrated to probabilities.

A lexicon is learned first: words and word beginnings that toxic documents hold far more
often than others. Features then measure how dense lexicon words are, how near they
stand to a second person ("you"), capitals, punctuation and disguised spelling. Gradient
boosted trees learn from the features, and an isotonic fit on rows that neither lexicon
nor trees have seen turns their margin into a probability.

Null texts count as empty and get the score of a text without any sign of toxicity.
Labels that are null, or of documents without a row, are left out; a repeated label
counts once, as toxic if any copy is. Toxic documents can be rare, so of many labels each
class is drawn for itself, and the calibration weighs its rows to undo that. With fewer
than four labels of a class every score is the share of toxic labels (0 if there are
none). Only the text is ever an input of a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from marketbars.llm.storage import written
from marketbars.llm.words import Words, hash_words, split_words, text_chunks

# Forms of "you" and "your" in English, German, French and Spanish.
SECOND_PERSON = "you your yours you're u du dich dir dein deine ihr euch tu toi te ton ta vous votre tú ti usted ustedes vosotros"
# Digits and signs written in place of the letters they look like.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
FEATURES = ("log_hits", "hit_density", "strongest", "near_you", "capitals", "marks", "punctuation", "disguised_hits", "disguised_words")
NEAR = 5  # words between a lexicon word and a second person


@dataclass(frozen=True)
class ToxicityConfig:
    """``max_labelled`` bounds the labelled documents that the model learns from: up to half of each class, or more if the other has fewer.

    They are picked by a hash of the id.
    """

    max_labelled: int = 20_000
    max_terms: int = 5_000
    min_documents: int = 3  # toxic documents that must hold a lexicon term
    min_lift: float = 8.0  # how much more often toxic documents must hold it
    trees: int = 10
    depth: int = 3
    seed: int = 7


@dataclass(frozen=True)
class ToxicityModel:
    terms: np.ndarray  # hashes of the lexicon's terms, sorted
    weights: np.ndarray  # their log lift
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _trim(words: Words) -> None:
    """Leave out punctuation at the edges of words."""
    edge = np.isin(np.arange(256), np.frombuffer(b".,;:!?\"'()[]", np.uint8))
    for _ in range(3):
        words.end -= edge[words.data[np.maximum(words.end - 1, 0)]] & (words.end - words.start > 1)
    words.start += edge[words.data[np.minimum(words.start, len(words.data) - 1)]] & (words.end - words.start > 1)


def _terms(words: Words) -> list[np.ndarray]:
    """Hashes of each word and of its first 4, 5 and 6 bytes; a shorter word has no such beginning (0)."""
    out = [hash_words(words)]
    for k in (4, 5, 6):
        short = words.end - words.start < k
        begin = Words(words.data, words.start, np.where(short, words.end, words.start + k), words.first, words.text_start)
        out.append(np.where(short, 0, hash_words(begin) ^ np.uint64(k)))
    return out


def _term_counts(labelled: DataFrame) -> DataFrame:
    """How many toxic and other documents hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            for at, texts in text_chunks(batch["text"]):
                words = split_words(texts, lower=True)
                if not len(words.start):
                    continue
                _trim(words)
                doc = np.repeat(np.arange(len(texts)), words.counts()).astype(np.uint64)
                pairs = np.unique(np.stack([np.concatenate(_terms(words)), np.tile(doc, 4)]), axis=1)
                term, which = np.unique(pairs[0], return_inverse=True)
                label = toxic[at + pairs[1].astype(np.int64)]
                counts = [np.bincount(which, weights=x, minlength=len(term)).astype(np.int64) for x in (label, 1 - label)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (term.view(np.int64), *counts)], names=["term", "toxic", "clean"])

    return labelled.select("text", "toxic").mapInArrow(run, "term long, toxic long, clean long")


def _features(texts: pa.Array, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` for each text."""
    words = split_words(texts)
    n, lengths = words.counts(), np.diff(words.text_start)
    out = np.zeros((len(n), len(FEATURES)))
    if not len(words.start):
        return out
    doc = np.repeat(np.arange(len(n)), n)
    per_doc = lambda x: np.bincount(doc, weights=x, minlength=len(n))
    data = words.data
    of_bytes = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[words.text_start])
    capitals = of_bytes((data >= 65) & (data <= 90))
    marks = of_bytes(np.isin(data, np.frombuffer(b"!?", np.uint8)))
    punctuation = of_bytes(np.isin(data, np.frombuffer(b"!?.,;:#*$%&|<>@_~^", np.uint8)))

    def hits(data: np.ndarray, which: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The weight of the heaviest lexicon term that each of these words is or begins with."""
        plain = Words(data, words.start[which].copy(), words.end[which].copy(), words.first, words.text_start)
        _trim(plain)
        best = np.zeros(len(plain.start))
        if len(terms) and len(best):
            for found in _terms(plain):
                at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
                np.maximum(best, np.where(terms[at] == found, weights[at], 0), out=best)
        return best

    low = np.arange(256, dtype=np.uint8)
    low[65:91] += 32
    plain = hits(low[data])
    odd = np.zeros(256, bool)
    for sign, letter in DISGUISES.items():
        odd[ord(sign)] = True
        low[ord(sign)] = ord(letter)
    signs = np.concatenate([[0], np.cumsum(odd[data])])
    letters = np.concatenate([[0], np.cumsum((data | 32 >= 97) & (data | 32 <= 122))])
    mixed = (signs[words.end - 1] > signs[words.start]) & (letters[words.end] > letters[words.start])
    hidden = np.zeros(len(doc))
    unclear = np.flatnonzero(mixed & (plain == 0))
    hidden[unclear] = hits(low[data], unclear)

    you = np.sort(hash_words(split_words(pa.array([SECOND_PERSON]))))
    trimmed = split_words(texts, lower=True)
    _trim(trimmed)
    person = np.flatnonzero(np.isin(hash_words(trimmed), you))
    place = np.flatnonzero(plain + hidden)
    near = np.zeros(len(doc))
    if len(person) and len(place):
        k = np.searchsorted(person, place)
        for side in (person[np.maximum(k - 1, 0)], person[np.minimum(k, len(person) - 1)]):
            near[place[(abs(side - place) <= NEAR) & (doc[side] == doc[place])]] = 1
    strongest = np.zeros(len(n))
    np.maximum.at(strongest, doc, plain + hidden)
    count = per_doc((plain + hidden) > 0)
    share = lambda x: x / np.maximum(n, 1)
    columns = [np.log1p(count), share(count), strongest, share(per_doc(near)), capitals / np.maximum(lengths, 1), share(marks), share(punctuation), share(per_doc(hidden > 0)), share(per_doc(mixed))]
    return np.stack(columns, axis=1)


def measure(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the feature array of each text."""
    rows = docs.select(*keep, F.col("text").alias("_text"))
    schema = docs.select(*keep).schema.add("_features", ArrayType(DoubleType()))
    terms, weights = model.terms, model.weights  # the fitted trees stay with the driver

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_chunks(batch["_text"]):
                values = _features(texts, terms, weights)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(FEATURES)), pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(at, len(texts)) for c in keep), lists], names=[*keep, "_features"])

    return rows.mapInArrow(run, schema)


def fit_toxicity(docs: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic``) covers."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = written(known.where("toxic in (0, 1)").join(docs.select("doc_id"), "doc_id", "left_semi"), "known-labels")
    of_class = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    toxic, clean = of_class.get(1, 0), of_class.get(0, 0)
    base_rate = toxic / max(toxic + clean, 1)
    half = config.max_labelled // 2
    drawn = {1: min(toxic, max(half, config.max_labelled - clean)), 0: min(clean, max(half, config.max_labelled - toxic))}

    def draw(label: int) -> DataFrame:
        """Documents of one class, dealt evenly over four parts; each stands for ``weight`` of them."""
        order = [F.xxhash64("doc_id", F.lit(config.seed)), F.col("doc_id")]
        taken = known.where(F.col("toxic") == label).orderBy(*order).limit(drawn[label])
        part = F.row_number().over(Window.partitionBy("toxic").orderBy(*order)) % 4
        return taken.select("doc_id", "toxic", part.alias("part"), F.lit(of_class.get(label, 0) / max(drawn[label], 1)).alias("weight"))

    # At most max_labelled rows of a few numbers: small enough to send everywhere.
    sample = F.broadcast(draw(1).union(draw(0)))
    labelled = written(docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "text", "toxic", "part", "weight"), "labelled-texts")
    counts = {(r.part, r.toxic): r["count"] for r in labelled.groupBy("part", "toxic").count().collect()}
    nothing = ToxicityModel(np.empty(0, np.uint64), np.empty(0), base_rate)
    if not all(counts.get((p, t)) for p in range(4) for t in (0, 1)):
        return nothing

    toxic, clean = (counts[0, t] + counts[1, t] for t in (1, 0))
    lift = (F.col("toxic") / toxic) / ((F.col("clean") + 0.5) / clean)
    terms = (
        _term_counts(labelled.where("part < 2")).where("term <> 0").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= config.min_documents) & (lift >= config.min_lift))
        .select("term", F.log(lift).alias("weight"), (F.col("toxic") * F.log(lift)).alias("gain"))
        .orderBy(F.desc("gain"), "term").limit(config.max_terms).toPandas()
    )
    hashes = terms["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    lexicon = ToxicityModel(hashes[order], terms["weight"].to_numpy(np.float64)[order], base_rate)

    rows = measure(labelled.where("part >= 2"), lexicon, ("part", "toxic", "weight")).coalesce(8)
    rows = rows.select("part", "weight", F.col("toxic").cast("double").alias("label"), array_to_vector("_features").alias("_features")).persist()
    trees = GBTClassifier(
        featuresCol="_features", predictionCol="_class", maxIter=config.trees, maxDepth=config.depth, stepSize=0.3, seed=config.seed
    ).fit(rows.where("part = 2"))
    trees.setRawPredictionCol("_raw").setProbabilityCol("_probability")
    calibration = IsotonicRegression(featuresCol="_margin", predictionCol="_predicted", weightCol="weight").fit(_margin(rows.where("part = 3"), trees))
    rows.unpersist()
    return ToxicityModel(lexicon.terms, lexicon.weights, base_rate, trees, calibration)


def _margin(rows: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(rows).withColumn("_margin", vector_to_array("_probability")[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``_score``, from 0 to 1, for each row."""
    if model.trees is None or model.calibration is None:
        return docs.select(*keep, F.lit(model.base_rate).alias("_score"))
    rows = measure(docs, model, keep).withColumn("_features", array_to_vector("_features"))
    return model.calibration.transform(_margin(rows, model.trees)).select(*keep, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "_predicted")).alias("_score"))
