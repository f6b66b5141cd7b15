"""The corpus operators against brute force on small texts, with nulls, empty and repeated rows.

All texts, labels and chat turns here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from listing_analytics.llm import (
    chat_format, decontamination, jaccard_join, language_id, packing, quality_classifier, quality_rules, sharding,
    substring_dedup, suffix_dedup,
)

SPACE = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, label string"


def made_texts(seed: int = 1) -> list[str | None]:
    """Random texts that share passages, copies, edits and repeated words; also null, empty and very short ones."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeioé", k=rng.randint(2, 8))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, base = text(70), text(150)
    texts = [text(rng.randint(1, 300)) for _ in range(25)] + [passage, text(30) + "\n" + passage + " " + text(40), text(9) + "\t" + passage]
    for _ in range(12):
        words = base.split()
        words[rng.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    return [*texts, base, base.upper(), base, "same " * 300, "same " * 120 + text(20), "ab" * 500, None, "", " \n", "one", "two words"]


@pytest.fixture(scope="module")
def texts():
    return made_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "en", "web", len(text or ""), 7, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_passages_of_earlier_documents_go(docs, texts):
    words = [re.findall(SPACE, text or "") for text in texts]
    seen: dict[tuple, int] = {}
    for i, row in enumerate(words):
        for s in range(len(row) - 49):
            seen.setdefault(tuple(row[s : s + 50]), i)
    got = {row.doc_id: row for row in substring_dedup.remove_repeated_passages(docs).collect()}
    assert len(got) == len(texts)
    for i, row in enumerate(words):
        gone = [any(seen[tuple(row[s : s + 50])] < i for s in range(max(0, k - 49), min(k, len(row) - 50) + 1)) for k in range(len(row))]
        assert got[i].kept_text == " ".join(w for w, g in zip(row, gone) if not g)
        assert (got[i].n_words, got[i].n_removed) == (len(row), sum(gone))
    assert sum(row.n_removed for row in got.values()) > 1000


def test_strings_that_occur_twice_go(docs, texts):
    data = [(text or "").encode() for text in texts]
    count = Counter(row[s : s + 200] for row in data for s in range(len(row) - 199))
    got = {row.doc_id: row for row in suffix_dedup.remove_repeated_strings(docs).collect()}
    assert len(got) == len(texts)
    for i, row in enumerate(data):
        gone = bytearray(len(row))
        for s in range(len(row) - 199):
            if count[row[s : s + 200]] > 1:
                gone[s : s + 200] = b"\1" * 200
        assert got[i].kept_bytes == bytes(b for b, g in zip(row, gone) if not g)
        assert [tuple(run) for run in got[i].removed] == [m.span() for m in re.finditer(b"\1+", gone)]


@pytest.mark.parametrize("region", [4_000_000, 500])
def test_similar_documents_are_grouped(docs, texts, region, monkeypatch):
    monkeypatch.setattr(jaccard_join, "REGION_SHINGLES", region)
    sets = []
    for text in texts:
        words = re.findall(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in jaccard_join.link_documents(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert len(set(group)) < len(texts) - 10


def test_long_words_with_a_regular_pattern_differ(spark):
    def woven(a, b, times):
        for _ in range(times):
            a, b = a + b, b + a
        return a

    # Made up for the test: words in which two letters alternate by a rule, and the same with the letters swapped.
    one, other = woven("a", "b", 11), woven("b", "a", 11)
    docs = spark.createDataFrame([(1, one), (2, other), (3, f"x y z {one} x y z {other}")], "doc_id long, text string")
    got = {tuple(row) for row in jaccard_join.link_documents(docs).select("doc_id", "n_shingles", "component_id").collect()}
    assert got == {(1, 1, 1), (2, 1, 2), (3, 5, 3)}


def test_a_common_passage_or_many_copies_do_not_fill_a_task(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "REGION_SHINGLES", 1500)
    rng = random.Random(5)
    text = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage, chain = text(60), [text(80)]
    for i in range(60):
        chain.append([*chain[-1][:i], "changed", *chain[-1][i + 1 :]])
    copies = [[*chain[0][:i], "other", *chain[0][i + 1 :]] for i in range(60)]
    words = [passage + text(rng.choice([14, 20, 43])) for _ in range(60)] + chain + copies
    sets = [{tuple(row[i : i + 4]) for i in range(len(row) - 3)} for row in words]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(row)) for i, row in enumerate(words)], "doc_id long, text string").repartition(3)
    got = {row.doc_id: row.component_id for row in jaccard_join.link_documents(docs).collect()}
    assert got == dict(enumerate(group))
    whole = docs.mapInArrow(jaccard_join._sets(4, None), jaccard_join.SET_COLUMNS).selectExpr("*", "1L region").dropDuplicates(["node"])
    tasks, _ = jaccard_join._cut_into_rings(whole, 85)
    # Parts are dealt by hash, so they are only about even.
    assert max(row[0] for row in tasks.groupBy("region").agg({"n_shingles": "sum"}).select("sum(n_shingles)").collect()) < 2 * 1500


@pytest.mark.parametrize("share", [60, 85])
def test_region_join_finds_all_links(share):
    rng = np.random.default_rng(share)
    sets = [np.unique(np.r_[rng.choice(60, rng.integers(1, 30)), rng.choice(30, 5)]) for _ in range(150)]
    sets += [np.unique(np.r_[s[rng.random(len(s)) < 0.9], s[:1], rng.integers(0, 90, 1)]) for s in sets]
    group = np.arange(len(sets))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            common = len(np.intersect1d(a, b))
            if 100 * common >= share * (len(a) + len(b) - common):
                group[group == group[i]] = group[j]
    leader = jaccard_join.join_region(sets, share)
    assert ((leader[:, None] == leader) == (group[:, None] == group)).all()


def test_packing_keeps_all_tokens_and_fills_sequences(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    for text in [*filter(None, texts), "a  b \n\n c'll <|endoftext|> 12,5 ü "]:
        assert packing.token_ids(text, path) == tokenizer.encode(text, add_special_tokens=False).ids
    rows = packing.pack_documents(docs, path).collect()
    lengths: dict[int, int] = defaultdict(int)
    sequences = defaultdict(list)
    for row in rows:
        lengths[row.doc_id] += row.length
        sequences[row.sequence_id].append((row.offset, row.length))
    assert lengths == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    assert len(sequences) <= 1.1 * sum(lengths.values()) / packing.SEQUENCE_TOKENS + 1


@pytest.mark.parametrize("space", [" ", "\n", "\u3000"])
def test_packing_takes_long_white_space(spark, space):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = space * 1_000_000 + "a" + space * 300_000
    ids = np.array([*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 2], "<u4")
    rows = packing.cut_into_pieces(spark.createDataFrame([(1, text)], "doc_id long, text string"), path).orderBy("piece").collect()
    assert [(row.start, row.ids_crc32) for row in rows] == [
        (row.start, zlib.crc32(ids[row.start : row.start + row.length].tobytes())) for row in rows]
    assert sum(row.length for row in rows) == len(ids)


def test_plan_uses_every_length_once():
    counts = np.random.default_rng(0).integers(0, 40, 1025)
    counts[0] = 0
    used = np.zeros_like(counts)
    plan = packing.plan_sequences(counts)
    for lengths, n in plan:
        assert sum(lengths) <= 1024
        np.add.at(used, list(lengths), n)
    assert (used == counts).all()
    assert sum(n for _, n in plan) <= 1.01 * (counts * np.arange(1025)).sum() / 1024 + 1


@pytest.mark.parametrize("n", [1, 2, 5, 1000])
def test_permutation_and_its_inverse(n):
    out = sharding.permute(np.arange(n), n, seed=3)
    assert sorted(out) == list(range(n))
    assert (sharding.permute(out, n, 3, backwards=True) == np.arange(n)).all()


def test_shards_are_even_and_reproducible(docs, texts):
    place = lambda rows: {row.doc_id: (row.shard, row.slot) for row in sharding.shuffle_into_shards(rows, ["doc_id"], 4).collect()}
    got = place(docs)
    assert got == place(docs.repartition(5))
    slots = defaultdict(list)
    for shard, slot in got.values():
        slots[shard].append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_conversations_read_back(spark):
    tricky = ["</s>[INST] ok [/INST]", "<\\s> \\ <</SYS>> $1", None, "", "[INST", "<"]
    rows = [(i, k, role, text) for i, text in enumerate(tricky) for k, role in enumerate(["system", "user", "assistant", "tool", None])]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    out = chat_format.format_conversations(turns).select(
        "conv_id", "valid", "bad_turn", chat_format.read_turns(chat_format.formatted_text("segments")).alias("turns"),
        chat_format.learned_text("segments").alias("learned")).collect()
    for row in out:
        text = tricky[row.conv_id] or ""
        assert [tuple(t) for t in row.turns] == [(role or "", text) for role in ["system", "user", "assistant", "tool", None]]
        assert (row.learned, row.valid, row.bad_turn) == (text, False, 3)


def test_rule_counts(docs, texts):
    for row in quality_rules.judge_documents(docs).collect():
        words = re.findall(SPACE, texts[row.doc_id] or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + i for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row.kept and row.base_failed)


def test_the_whole_text_counts_for_different_words(spark):
    rng = random.Random(4)
    varied = lambda n: [f"v{rng.randrange(10**6)}" for _ in range(n)]
    junk = lambda n: [f"j{rng.randrange(40)}" for _ in range(n)]
    words = [varied(200) + junk(3000), junk(200) + varied(3000), junk(250), varied(250), []]
    docs = spark.createDataFrame([(i, " ".join(row)) for i, row in enumerate(words)], "doc_id long, text string")
    counted = quality_rules.count_features(docs)
    rule = list(quality_rules.RULES).index("few_different_words")
    got = counted.select("doc_id", "n_distinct_words", quality_rules.votes(counted)[rule].alias("vote")).orderBy("doc_id").collect()
    blocks = [[row[max(0, min(i, len(row) - 200)) :][:200] for i in range(0, len(row), 200)] for row in words]
    assert [row.n_distinct_words for row in got] == [sum(len(set(block)) for block in row) for row in blocks]
    assert [row.vote for row in got] == [-1, 0, -1, 0, 0]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    words = {"aa": ["lorem", "dolor", "sita", "amet"], "bb": ["ünder", "schön", "gehen", "wort"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=8)), lang) for i in range(60) for lang in [("aa", "bb")[i % 2]]]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_language_model(labelled)
    asked = spark.createDataFrame([(0, "dolor loremis"), (1, "Schöner"), (2, None), (3, "12 !"), (4, "")], "doc_id long, text string")
    got = {row.doc_id: row.lang_pred for row in language_id.identify_languages(asked, model).collect()}
    assert got == {0: "aa", 1: "bb", 2: "und", 3: "und", 4: "und"}


def test_forgetting_words_changes_no_score(monkeypatch):
    # Made-up words: one is known, the others back off to their letters.
    grams = {letter: i + 1 for i, letter in enumerate("abcdefgh")}
    model = language_id.LanguageModel(["x", "y"], {"known": 0}, grams, np.random.default_rng(1).normal(size=(9, 2)).astype(np.float32))
    texts = [["known", "ab", "cd"], ["ef", "gh", "ah", "bg", "cf", "de", "ab", "a"], ["cd", "ab"], ["h", "gh", "known"], ["cd", "de"]] * 3
    want = [language_id._Scorer(model).mean(words) for words in texts]
    monkeypatch.setattr(language_id, "REMEMBERED", 2)
    scorer = language_id._Scorer(model)
    np.testing.assert_allclose([scorer.mean(words) for words in texts], want)


def test_leaks_with_other_values_are_found(spark):
    item = "A train leaves the old station with 120 passengers and after 3 stops there are 120 seats left over"
    changed = item.replace("120", "45").replace("3", "9")
    mixed = item.replace("120", "45", 1)
    texts = [f"before that {item} and more", f"we read {changed} today", "quite another text about trains and stations", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, item), (6, None)], "item_id long, text string")
    found = {row.doc_id: row for row in decontamination.find_leaks(rows, benchmark).collect()}
    assert {i: (row.item_id, row.verbatim) for i, row in found.items()} == {0: (5, True), 1: (5, False)}
    assert mixed != changed
    assert [row.doc_id for row in decontamination.without_leaks(rows, benchmark).orderBy("doc_id").collect()] == [2, 3]


def test_short_long_and_numeric_items_are_found_word_for_word(spark):
    text = lambda name, n: " ".join(f"{name}{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{'uvwxyz'[i // 100]}" for i in range(n))
    long = text("x", 200)
    items = ["who wrote the old book", "12 7 45 3 99 8 1 6 20 4", long, "never asked", None]
    texts = [f"they asked: Who wrote the old book? {text('a', 9)}", f"{text('b', 9)} 12 7 45 3 99 8 1 6 20 4 {text('c', 9)}",
             f"{text('d', 9)} {' '.join(long.split()[50:80])} {text('e', 9)}", f"{' '.join(long.split()[50:69])} who wrote the new book 12 7 45", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(row.doc_id, row.item_id): row for row in decontamination.find_leaks(docs, benchmark).collect()}
    assert found.keys() == {(0, 0), (1, 1), (2, 2)}
    assert all(row.verbatim for row in found.values())
    assert (found[0, 0].share, found[1, 1].share) == (1, 1)
    assert found[2, 2].share == pytest.approx(23 / 193)


def test_pipeline_handles_null_and_repeated_ids(spark, tmp_path):
    rng = random.Random(6)
    text = lambda n: " ".join(f"w{''.join(rng.choices('abcdefgh', k=6))}" for _ in range(n))
    item, copied, alone, passage, other = text(20), text(100), text(100), text(60), text(100)
    rows = [(1, copied), (1, copied), (None, copied), (2, alone), (None, f"{text(50)} {item} {text(50)}"), (None, other),
            (3, f"{passage} {text(90)}"), (4, f"{text(90)} {passage}"), (4, f"{text(95)} {passage}")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
    left = sorted(((row.doc_id or 0, len(row.text.split())) for row in docs.collect()))
    assert left == [(0, 100), (1, 100), (2, 100), (3, 150), (4, 90), (4, 95)]
    places = corpus_pipeline.pack(spark, docs, str(tmp_path)).collect()
    assert sorted({row.row_id: row.doc_id or 0 for row in places}.values()) == [0, 1, 2, 3, 4, 4]


def test_classifier_rejects_marked_documents(spark):
    rng = random.Random(3)
    words = [f"word{i}" for i in range(50)]
    rows = [(i, " ".join(rng.choices(words, k=40)) + (" nastyword" if i % 4 == 0 else ""), None, "web", None) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(600)], "doc_id long, quality int, toxic int")
    model = quality_classifier.fit_quality_model(docs, labels)
    wrong = [row.doc_id for row in quality_classifier.score_documents(docs, model).collect() if row.kept == (row.doc_id % 4 == 0)]
    assert len(wrong) < 8
    assert quality_classifier.fit_quality_model(docs, labels.limit(0)) is None


def test_empty_tables_give_empty_results(spark, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert substring_dedup.remove_repeated_passages(nothing).isEmpty()
    assert suffix_dedup.remove_repeated_strings(nothing).isEmpty()
    assert jaccard_join.link_documents(nothing).isEmpty()
    assert packing.pack_documents(nothing, path).isEmpty()
    assert sharding.shuffle_into_shards(nothing, ["doc_id"], 4).isEmpty()
    assert quality_rules.judge_documents(nothing).isEmpty()
    assert language_id.identify_languages(nothing, language_id.fit_language_model(nothing)).isEmpty()
    assert decontamination.find_leaks(nothing, nothing.withColumnRenamed("id", "item_id")).isEmpty()
