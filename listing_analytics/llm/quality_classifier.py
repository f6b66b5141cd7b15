"""Scores documents by two classifiers that teach each other: one of the text, one of its metadata.

Both are logistic regressions that learn from the labelled documents. In each
round they judge unlabelled ones, and what one is sure of becomes a label for
the other (co-training). At last a third, small model weighs and calibrates
the two on labelled documents that neither has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_analytics.llm.text_hash import Spans, Texts, lists, mix, slices

FEATURES = 1 << 18
ROUNDS = 2
STEPS = 2000
STEP_SIZE = 1.0
#: Only features whose shares among good and bad documents differ by so many standard errors count.
LEAST_DIFFERENCE = 4.0
#: Nor does a feature count that fewer documents than this have.
LEAST_DOCUMENTS = 20
#: Draws weights to 0.
SHRINKAGE = 1e-5
#: How sure one classifier must be to teach the other.
SURE = 0.98
#: Words longer than this many bytes also count by their beginning, whatever their ending.
STEM = 6
HELD_BACK = 0.25
VIEWS = ("content", "metadata")


@dataclass(frozen=True)
class QualityModel:
    """Weights of each view's features, and how the two views' log odds are put together."""

    views: dict[str, np.ndarray]
    combined: np.ndarray


def _feature(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(FEATURES)).astype(np.int64)


def content_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Features of each row's text, and where each row's begin: its different words and marks, how varied and how long it is.

    Words are runs of letters and digits in lower case; marks are runs of other
    characters. The beginnings of long words count too, and once more if several
    words of the text share one, so that a word tells in all its inflected forms.
    """
    data = texts.lower_ascii().data
    solid = ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57)) | (data >= 128)
    kind = np.where((data == 32) | ((data >= 9) & (data <= 13)), 0, np.where(solid, 1, 2))
    change = np.r_[True, kind[1:] != kind[:-1], True][: len(data) + 1]
    change[texts.offsets] = True
    bounds = np.flatnonzero(change)
    starts, ends = bounds[:-1], bounds[1:]
    starts, ends = starts[kind[starts] > 0], ends[kind[starts] > 0]
    first = np.searchsorted(starts, texts.offsets)
    n = np.diff(first)
    row = np.repeat(np.arange(len(n)), n)
    spans = Spans(data)
    code = np.unique((row << 18) | _feature(spans.hash(starts, ends)))
    long = ends - starts > STEM
    stems, times = np.unique((row[long] << 18) | _feature(spans.hash(starts[long], starts[long] + STEM) + np.uint64(1)), return_counts=True)
    repeated = stems[times > 1]
    repeated = (repeated >> 18 << 18) | _feature(mix((repeated & (FEATURES - 1)).astype(np.uint64) + np.uint64(300)))
    row = code >> 18
    different = np.bincount(row, minlength=len(n))
    variety = mix((10 * different // np.maximum(np.minimum(n, 200), 1)).clip(0, 10).astype(np.uint64) + np.uint64(100))
    length = mix(np.log2(n + 1).astype(np.uint64) + np.uint64(200))
    extra = _feature(np.stack([variety, length])) | (np.arange(len(n)) << 18)
    code = np.sort(np.r_[code, stems, repeated, extra.ravel()])
    return code & (FEATURES - 1), np.searchsorted(code >> 18, np.arange(len(n) + 1))


def _metadata() -> Column:
    """Features of a document's source, language and size; a null is a value of its own."""
    parts = {"source": F.col("source"), "lang": F.col("lang"), "size": F.floor(F.log2(F.greatest(F.coalesce("n_chars", F.lit(0)), F.lit(0)) + 1))}
    return F.array(*[F.pmod(F.xxhash64(F.lit(name), F.coalesce(value.cast("string"), F.lit(""))), F.lit(FEATURES)) for name, value in parts.items()])


def log_odds(weights: np.ndarray, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log odds that each row is good; the last weight counts for every row."""
    sums = np.r_[0.0, np.cumsum(weights[features], dtype=float)]
    return sums[first[1:]] - sums[first[:-1]] + weights[-1]


def fit_weights(features: np.ndarray, first: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Logistic regression on rows of features; steps shrink for features often changed."""
    weights, changed = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-6)
    size = np.diff(first)
    with_good = np.bincount(features, np.repeat(good, size), FEATURES)
    with_bad = np.bincount(features, np.repeat(~good, size), FEATURES)
    share, (n_good, n_bad) = (with_good + with_bad) / len(good), (max(good.sum(), 1), max((~good).sum(), 1))
    error = np.sqrt((share * (1 - share)).clip(1e-12) * (1 / n_good + 1 / n_bad))
    differs = np.abs(with_good / n_good - with_bad / n_bad) >= LEAST_DIFFERENCE * error
    telling = (differs & (with_good + with_bad >= LEAST_DOCUMENTS))[features]
    first = np.r_[0, np.cumsum(telling)][first]
    features, size = features[telling], np.diff(first)
    for _ in range(STEPS):
        error = (1 / (1 + np.exp(-log_odds(weights, features, first).clip(-50, 50))) - good) / len(good)
        slope = np.r_[np.bincount(features, np.repeat(error, size), FEATURES), error.sum()] + SHRINKAGE * weights
        changed += slope**2
        weights -= STEP_SIZE * slope / np.sqrt(changed)
    return weights


def fit_odds(odds: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of the two views' log odds and a constant, by Newton's method."""
    x, weights = np.c_[odds, np.ones(len(odds))], np.zeros(odds.shape[1] + 1)
    for _ in range(20):
        p = 1 / (1 + np.exp(-(x @ weights).clip(-30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, x.T @ (p - good) + 1e-2 * weights)
    return weights


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        features, first = content_features(Texts(batch.column("text")))
        yield pa.RecordBatch.from_arrays(
            [batch.column("good"), batch.column("held"), lists(pa.array(features), first), batch.column("metadata")],
            ["good", "held", "content", "metadata"])


def fit_quality_model(docs: DataFrame, labels: DataFrame, labelled: int = 8_000, unlabelled: int = 4_000) -> QualityModel | None:
    """Learns what is good: ``quality`` 1 and ``toxic`` 0 in ``labels``.

    About ``labelled`` labelled and ``unlabelled`` other documents are used,
    whole, chosen by a hash of their ids; so fitting takes the same time and
    memory for any corpus. Labels with nulls are left out. None if the labels
    aren't of both kinds.
    """
    chance = lambda name: F.pmod(F.xxhash64(F.lit(name), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    judged = labels.select("doc_id", good.alias("good")).dropna().dropDuplicates(["doc_id"])
    chosen = judged.filter(chance("label") < labelled / max(judged.count(), 1))
    columns = [F.col("text"), _metadata().alias("metadata"), "good", (chance("held") < HELD_BACK).alias("held")]
    known = docs.join(F.broadcast(chosen), "doc_id").select(*columns)
    pool = (docs.filter(chance("pool") < unlabelled / max(docs.count(), 1)).join(F.broadcast(chosen), "doc_id", "left_anti")
            .withColumn("good", F.lit(None).cast("boolean")).select(*columns))
    rows = known.unionByName(pool).mapInArrow(
        _featurize, "good boolean, held boolean, content array<long>, metadata array<long>").toArrow().combine_chunks()
    label = rows["good"].fill_null(False).to_numpy().astype(bool)
    is_known = rows["good"].is_valid().to_numpy().astype(bool)
    held = is_known & rows["held"].fill_null(False).to_numpy().astype(bool)
    taught = is_known & ~held
    if any(len(np.unique(label[part])) < 2 for part in (held, taught)):
        return None

    def part(view: str, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        column = rows[view].filter(pa.array(chosen)).combine_chunks()
        return column.flatten().to_numpy(), np.r_[0, np.cumsum(column.value_lengths().to_numpy())]

    views: dict[str, np.ndarray] = {}
    lessons = {view: (taught, label) for view in VIEWS}
    for step in range(ROUNDS + 1):
        views = {view: fit_weights(*part(view, chosen), answer[chosen]) for view, (chosen, answer) in lessons.items()}
        for view, teacher in zip(VIEWS, reversed(VIEWS)):
            odds = np.zeros(len(label))
            odds[~is_known] = log_odds(views[teacher], *part(teacher, ~is_known))
            sure = ~is_known & (np.abs(odds) >= np.log(SURE / (1 - SURE)))
            lessons[view] = (taught | sure, np.where(is_known, label, odds > 0))
    odds = np.stack([log_odds(views[view], *part(view, held)) for view in VIEWS], axis=1)
    return QualityModel({view: weights.astype(np.float32) for view, weights in views.items()}, fit_odds(odds, label[held]))


def score_documents(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id``, ``quality`` (probability of being good) and ``kept`` (0.5 or more) for each row of ``docs``.

    ``docs`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``, any
    of them null; other columns are ignored. Without a model all are kept, with a null quality.
    """
    if model is None:
        return docs.select("doc_id", F.lit(None).cast("double").alias("quality"), F.lit(True).alias("kept"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        views, combined = shared.value.views, shared.value.combined
        for batch in slices(batches):
            metadata = batch.column("metadata")
            size = np.r_[0, np.cumsum(metadata.value_lengths().to_numpy())]
            odds = np.stack([log_odds(views["content"], *content_features(Texts(batch.column("text")))),
                             log_odds(views["metadata"], metadata.flatten().to_numpy(), size)], axis=1)
            quality = 1 / (1 + np.exp(-(odds @ combined[:-1] + combined[-1]).clip(-50, 50)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(quality), pa.array(quality >= 0.5)],
                                             ["doc_id", "quality", "kept"])

    return docs.select("doc_id", "text", _metadata().alias("metadata")).mapInArrow(run, "doc_id long, quality double, kept boolean")
