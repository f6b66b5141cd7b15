"""Tells the language of a text by its words, and by letter sequences where a word is unknown.

Known words score by the logarithm of their frequency in each language. An
unknown word backs off to its letter sequences, the longest length first at
which any of them is known.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
LONGEST_GRAM = 5
#: Unknown words that a task remembers before it starts anew.
REMEMBERED = 200_000
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    """Scores by word and by letter sequence: one row of ``scores`` for each, one column for each language."""

    languages: list[str]
    rows: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray


def _grams(word: str, n: int) -> list[str]:
    edged = f" {word} "
    return [edged[i : i + n] for i in range(len(edged) - n + 1)]


def _log_shares(counts: dict[str, np.ndarray], n_languages: int) -> tuple[dict[str, int], np.ndarray]:
    """A row for each key: the logarithm of its share in each language, one added to each count."""
    table = np.array(list(counts.values()), float).reshape(-1, n_languages) + 1.0
    return {key: i for i, key in enumerate(counts)}, np.log(table / table.sum(axis=0))


def fit_language_model(labelled: DataFrame, docs_per_language: int = 4_000, words_per_language: int = 40_000) -> LanguageModel:
    """Learns from ``labelled`` (``doc_id``, ``text``, ``lang``), whose languages aren't null.

    It reads about ``docs_per_language`` whole texts of each language, chosen by
    a hash, and keeps the ``words_per_language`` most frequent words of each, so
    the model's size doesn't depend on the corpus.
    """
    labelled = labelled.filter(F.col("lang").isNotNull())
    per_language = labelled.groupBy("lang").agg((docs_per_language / F.count("*")).alias("share"))
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    chosen = labelled.join(F.broadcast(per_language), "lang").filter(chance < F.col("share"))
    words = (chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
             .groupBy("lang", "word").agg(F.count("*").alias("n")))
    frequent = (words.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word")))
                .filter(F.col("place") <= words_per_language))
    found = frequent.select("lang", "word", "n").toPandas()
    languages = sorted(found["lang"].unique())
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((0, 0), np.float32))
    column = {lang: i for i, lang in enumerate(languages)}
    counts: dict[str, np.ndarray] = {}
    by_length: list[dict[str, np.ndarray]] = [{} for _ in range(LONGEST_GRAM + 1)]
    for lang, word, n in found.itertuples(index=False):
        counts.setdefault(word, np.zeros(len(languages)))[column[lang]] += n
        for length in range(1, LONGEST_GRAM + 1):
            for gram in _grams(word, length):
                by_length[length].setdefault(gram, np.zeros(len(languages)))[column[lang]] += 1
    rows, scores = _log_shares(counts, len(languages))
    grams: dict[str, int] = {}
    parts = [scores]
    for length in range(1, LONGEST_GRAM + 1):
        at, part = _log_shares(by_length[length], len(languages))
        grams |= {gram: i + sum(map(len, parts)) for gram, i in at.items()}
        parts.append(part)
    return LanguageModel(languages, rows, grams, np.concatenate(parts).astype(np.float32))


class _Scorer(dict):
    """Row of scores by word; unknown words get theirs by backing off when first met."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.start()

    def start(self) -> None:
        """Knows the model's words only."""
        model = self.model
        self.clear()
        self.update(model.rows)
        self.size = len(model.scores)
        self.scores = np.concatenate([model.scores, np.zeros((REMEMBERED, len(model.languages)), np.float32)])

    def __missing__(self, word: str) -> int:
        at = self.size
        self.size += 1
        if at == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        for length in range(LONGEST_GRAM, 0, -1):
            if known := [self.model.grams[g] for g in _grams(word, length) if g in self.model.grams]:
                self.scores[at] = self.model.scores[known].mean(axis=0)
                break
        self[word] = at
        return at

    def mean(self, words: list[str]) -> np.ndarray:
        """The mean score of these words in each language; unknown words are forgotten once there are too many."""
        if self.size > len(self.model.scores) + REMEMBERED:
            self.start()
        rows = [self[word] for word in words]
        return self.scores[rows].mean(axis=0, dtype=float)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id`` with ``lang_pred`` and ``score``, from the whole ``text`` alone.

    The score is the chosen language's probability if each word counted once
    per ten words of the text. Texts that are null or have no letter get
    ``und`` and 0, and so do all texts if the model knows no language.
    Repeated rows get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(shared.value)
        languages = shared.value.languages
        for batch in batches:
            found: list[str] = []
            scores: list[float] = []
            for text in batch.column("text"):
                words = _WORD.findall((text.as_py() or "").lower()) if languages else []
                if not words or not any(c.isalpha() for word in words for c in word):
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total = scorer.mean(words) * max(1.0, len(words) / 10)
                chance = np.exp(total - total.max())
                found.append(languages[int(chance.argmax())])
                scores.append(float(chance.max() / chance.sum()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
