"""Ranked search, window packing and conversation repair against brute force on small tables.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import heapq
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from listing_analytics.llm import conversation_repair, lexical_search, window_packing
from listing_analytics.llm.word_encoder import WordEncoder

DOCUMENTS = "doc_id long, text string, score long, number long, length long"
TERMS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéÉXY日", k=rng.randint(1, 6))) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(words, weights=range(300, 0, -1), k=rng.randint(1, 200)))) for i in range(400)]
    copy = " ".join(words[:40])
    return rows + [(i, copy) for i in range(400, 430)] + [(430, None), (431, ""), (432, " \n.."), (None, copy), (433, "same " * 9000), (7, copy), (7, copy)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, text, 1, 2, 3) for i, text in texts], DOCUMENTS).repartition(5)


# ------------------------------------------------------------------- search

def best_by_brute_force(texts, query, k):
    terms = lambda text: Counter(re.findall(TERMS, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    counted = [(i, terms(text)) for i, text in texts]
    n, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    scored = []
    for i, c in counted:
        size = 25 + 75 * c.total() * n // total
        score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1))) * (10**9 * c[term] // (1000 * c[term] + 8 * size))
                    for term, times in terms(query).items() if c[term])
        if score:
            scored.append((-score, math.inf if i is None else i))
    return [(rank, None if i == math.inf else i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]


@pytest.mark.parametrize("block_terms, indexed", [(200_000, 1_000_000), (30, 500)])
def test_search_finds_the_best_documents(spark, docs, texts, monkeypatch, block_terms, indexed):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(lexical_search, "INDEXED_POSTINGS", indexed)
    asked = [(i, " ".join((texts[i * 7][1] or "").split()[:25])) for i in range(12)] + [(20, texts[400][1]), (21, None), (22, "unheardof"), (23, "same same")]
    queries = spark.createDataFrame([(i, text, "x") for i, text in asked], "item_id long, text string, doc_id string")
    got = defaultdict(list)
    for row in lexical_search.rank_documents(docs, queries).orderBy("item_id", "rank").collect():
        got[row.item_id].append((row["rank"], row.doc_id, row.score))
    for i, query in asked:
        assert got[i] == best_by_brute_force(texts, query or "", 10)


def test_search_without_rows(docs):
    queries = docs.select(docs.doc_id.alias("item_id"), "text")
    assert lexical_search.rank_documents(docs, queries.limit(0)).count() == 0
    assert lexical_search.rank_documents(docs.limit(0), queries.limit(3)).count() == 0


# ------------------------------------------------------------------ packing

def test_words_get_the_ids_of_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng, encoder, tokenizer = random.Random(3), WordEncoder(path), Tokenizer.from_file(path)
    odd = "aB1 \n\t\x1c\x85\xa0 'sΣσéÉé.!日Å\x00​_$²½ªßİſǅ\xad"
    texts = ["".join(rng.choices([*odd, "<|endoftext|>", "don't"], k=rng.randint(0, 40))) for _ in range(3000)]
    for text in [*texts, " " * 1_000_000 + "a", "\n" * 1_000_000 + "a", "x" * 200_000]:
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_windows_are_those_of_best_fit_decreasing():
    rng = np.random.default_rng(1)
    for full in (8, 20, 100):
        for _ in range(100):
            lengths = np.sort(rng.integers(1, full + 1, rng.integers(1, 60)))[::-1]
            rooms: list[int] = []
            for length in lengths.tolist():
                room = min((r for r in rooms if r >= length), default=None)
                if room is not None:
                    rooms.remove(room)
                rooms.append((full if room is None else room) - length)
            groups = window_packing.plan_windows(np.bincount(lengths, minlength=full + 1))
            assert sorted(full - sum(a * b for a, b in g.runs) for g in groups for _ in range(g.windows)) == sorted(rooms)


def test_documents_are_packed_whole(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = window_packing.pack_into_windows(docs, path).collect()
    windows, pieces = defaultdict(list), defaultdict(list)
    for row in rows:
        windows[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id].append((row.start, row.length, row.ids_crc32, row.doc_tokens))
    for places in windows.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    expected = defaultdict(list)
    for i, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected[i] += [(s, len(ids[s : s + 2048]), zlib.crc32(ids[s : s + 2048].tobytes()), len(ids)) for s in range(0, len(ids), 2048)]
    assert {i: sorted(p) for i, p in pieces.items()} == {i: sorted(p) for i, p in expected.items()}
    used = sum(row.length for row in rows)
    assert len(windows) == -(-used // 2048)
    assert window_packing.pack_into_windows(docs.limit(0), path).count() == 0


# ------------------------------------------------------------------- repair

def cheapest_repair(turns):
    """Cost, audit and repaired turns by a search over all edits in order of (cost, audit)."""
    faults, seen = [], set()
    for role, text in turns:
        said = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    follows = {"start": ["system", "user"], "system": ["user"], "user": ["assistant"], "assistant": ["user"]}
    heap, done = [(0, "", 0, "start", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(turns) and last in ("start", "assistant"):
            return faults, cost, audit, list(out)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i < len(turns):
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last, out))
        for role in follows[last]:
            if role != "system":
                heapq.heappush(heap, (cost + 2, audit + "I", i, role, (*out, (role, ""))))
            if i < len(turns) and faults[i] in (None, "truncated"):
                extra, text = faults[i] is not None, turns[i][1]
                if turns[i][0] == role:
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, role, (*out, (role, text))))
                if role != "system":
                    heapq.heappush(heap, (cost + 2 + extra, audit + "R", i + 1, role, (*out, (role, text))))


@pytest.mark.parametrize("span", [2, 1024])
def test_repairs_are_the_cheapest(spark, monkeypatch, span):
    monkeypatch.setattr(conversation_repair, "SPAN_TURNS", span)
    rng = random.Random(2)
    said = ["Hello there.", "Well?", "cut sho", "", " \n", "Fine!", "yes.", "no.\n", *[f"Line {i}." for i in range(30)]]
    rows = [(c, t if rng.random() < 0.9 else None, rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]), rng.choice(said))
            for c in range(150) for t in range(rng.choice([1, 2, 3, 5, 9, 20]))]
    rows += [(200, None, None, None), (200, 1, "user", None), (201, 5, "user", "Same."), (201, 5, "user", "Same.")]
    rows += [(202, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(3000)]
    turns = spark.createDataFrame([(*row, 1, "x") for row in rows], "conv_id long, turn long, role string, text string, place int, kind string")
    reports, repaired = conversation_repair.repair_conversations(turns.repartition(4))
    got, left = {row.conv_id: row for row in reports.collect()}, defaultdict(list)
    for row in repaired.orderBy("conv_id", "position").collect():
        left[row.conv_id].append((row.role, row.text))
    talks = defaultdict(list)
    for conv_id, turn, role, text in rows:
        talks[conv_id].append((turn is not None, turn or 0, role or " ", text if text is not None else " "))
    assert got.keys() == talks.keys()
    for conv_id, talk in talks.items():
        talk = sorted(talk)
        faults, cost, audit, out = cheapest_repair([turn[2:] for turn in talk])
        numbers = {turn for known, turn, _, _ in talk if known}
        roles = [turn[2][0] for turn in talk]
        assert tuple(got[conv_id]) == (
            conv_id, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit)
        assert left[conv_id] == out


def test_repair_without_rows(spark):
    reports, repaired = conversation_repair.repair_conversations(
        spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert reports.count() == repaired.count() == 0
