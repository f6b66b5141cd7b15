"""Ranks all documents for each query by weighted common terms, a term at a time with few accumulators.

Documents are split among tasks, each of which indexes its own. For a query, a
task takes the terms from the rarest to the most frequent. An accumulator, the
partial score of a document, is created only while the terms still to come
could lift a new document among the best; after that, the documents that
already have one are looked up in the remaining postings, so that their scores
are exact. The best of all tasks are then ranked together.

Queries are taken in blocks of at most BLOCK_TERMS different terms, which
bounds what is sent to the tasks; each block reads the documents once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from listing_analytics.llm.text_hash import slices
from listing_analytics.session import checkpoint_dir

BLOCK_TERMS = 200_000
#: Postings that a task indexes together; each takes some 50 bytes.
INDEXED_POSTINGS = 1_000_000
#: Letters and digits of ASCII and all other characters, as UTF-8 bytes.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
LAST_ID = 2**63 - 1
HITS = "doc_id long, n_terms long, terms array<int>, counts array<long>"


class Query(NamedTuple):
    number: int
    terms: np.ndarray
    repeats: np.ndarray


def _blocks(queries: Iterator[Row]) -> Iterator[tuple[dict[bytes, int], list[Query]]]:
    """Queries with the numbers of their terms, in blocks of a bounded size."""
    known: dict[bytes, int] = {}
    block: list[Query] = []
    for row in queries:
        counts = Counter(TERM.findall((row.text or "").encode().lower()))
        if block and len(known) + len(counts) > BLOCK_TERMS:
            yield known, block
            known, block = {}, []
        terms = [known.setdefault(term, len(known)) for term in counts]
        block.append(Query(row.number, np.array(terms, np.int64), np.array(list(counts.values()), np.int64)))
    if block:
        yield known, block


def _find_hits(known: dict[bytes, int]):
    """Each document's number of terms, and those of the block's terms that it holds, with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, terms, counts = [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                found = TERM.findall((text or b"").lower())
                hits = Counter(map(known.get, found))
                hits.pop(None, None)
                sizes.append(len(found))
                terms.append(list(hits.keys()))
                counts.append(list(hits.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                ["doc_id", "n_terms", "terms", "counts"])
    return run


def _count_documents(n_known: int):
    """How many documents of each batch hold each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.bincount(batch.column("terms").flatten().to_numpy(), minlength=n_known)
            terms = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(found[terms])], ["term", "documents"])
    return run


class Corpus(NamedTuple):
    """How many documents have terms, their terms with repeats, and for each known term the documents that hold it and its weight."""

    documents: int
    terms: int
    holding: np.ndarray
    weights: np.ndarray


class Index:
    """Postings of some documents: for each term its documents in ascending order, with what it adds to their scores."""

    def __init__(self, rows: pa.Table, corpus: Corpus):
        self.ids = rows["doc_id"].fill_null(LAST_ID).to_numpy()
        terms, counts = (rows[name].combine_chunks() for name in ("terms", "counts"))
        docs = np.repeat(np.arange(len(rows)), terms.value_lengths().to_numpy(zero_copy_only=False))
        terms, counts, weights = terms.flatten().to_numpy(), counts.flatten().to_numpy(), corpus.weights
        order = np.argsort(terms, kind="stable")
        docs, terms, counts = docs[order], terms[order], counts[order]
        damping = 25 + 75 * rows["n_terms"].to_numpy() * corpus.documents // max(corpus.terms, 1)
        self.docs, self.gains = docs, weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * damping[docs]))
        self.starts = np.searchsorted(terms, np.arange(len(weights) + 1))
        self.bounds = np.zeros(len(weights), np.int64)
        np.maximum.at(self.bounds, terms, self.gains)

    def best(self, query: Query, holding: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents with scores above 0, and these; ``holding`` counts the documents that hold a term."""
        order = np.argsort(holding[query.terms], kind="stable")
        terms, repeats = query.terms[order], query.repeats[order]
        to_come = np.cumsum((self.bounds[terms] * repeats)[::-1])[::-1]
        scores, survivors = np.zeros(len(self.ids), np.int64), None
        for term, repeat, bound in zip(terms, repeats, to_come):
            docs, gains = (part[self.starts[term] : self.starts[term + 1]] for part in (self.docs, self.gains))
            if survivors is None and len(scores) > k and np.partition(scores, -k)[-k] > bound:
                survivors = np.flatnonzero(scores)
            if survivors is None:
                scores[docs] += gains * repeat
            elif len(docs):
                at = np.minimum(np.searchsorted(docs, survivors), len(docs) - 1)
                held = docs[at] == survivors
                scores[survivors[held]] += gains[at[held]] * repeat
        least = np.partition(scores, -k)[-k] if len(scores) > k else 0
        best = np.flatnonzero(scores >= max(least, 1))
        best = best[np.lexsort((self.ids[best], -scores[best]))][:k]
        return best, scores[best]


def _rank(queries: list[Query], corpus: Corpus, k: int):
    def found(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(parts).combine_chunks()
        index = Index(rows, corpus)
        for query in queries:
            best, scores = index.best(query, corpus.holding, k)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(best), query.number)), rows["doc_id"].combine_chunks().take(pa.array(best)),
                                              pa.array(scores)], ["number", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, postings = [], 0
        for batch in batches:
            parts.append(batch)
            postings += len(batch.column("terms").flatten())
            if postings > INDEXED_POSTINGS:
                yield from found(parts)
                parts, postings = [], 0
        if parts:
            yield from found(parts)
    return run


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each query best.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; other
    columns are ignored. Terms are runs of letters and digits, and of any
    characters outside ASCII; only A to Z are lower-cased. A document's score
    sums, over the query's terms with repeats, the term's weight, which falls
    with the share of documents that hold it, times a factor that grows with
    its count in the document and falls with the document's length. Weights
    are rounded down to whole numbers and so are scores, so equal inputs give equal ranks.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; of equal scores
    the least id comes first, a null one last. Documents with score 0 aren't
    returned, so a null or empty query or document never appears. Each row of
    ``queries`` is a query of its own, also if rows share an id.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    asked = queries.select("item_id", "text").checkpoint().withColumn("number", F.monotonically_increasing_id())
    answers = []
    for known, block in _blocks(asked.toLocalIterator()):
        hits = docs.mapInArrow(_find_hits(known), HITS).checkpoint()
        documents, terms = hits.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        holding = np.zeros(len(known), np.int64)
        counted = hits.select("terms").mapInArrow(_count_documents(len(known)), "term long, documents long")
        for term, n in counted.groupBy("term").agg(F.sum("documents")).collect():
            holding[term] = n
        weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        answers.append(hits.mapInArrow(_rank(block, Corpus(documents, terms, holding, weights), k), "number long, doc_id long, score long"))
    if not answers:
        return asked.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    best_first = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (reduce(DataFrame.unionByName, answers).withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
            .join(asked.select("number", "item_id"), "number").select("item_id", "rank", "doc_id", "score"))
