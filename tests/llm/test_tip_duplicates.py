"""Near-duplicate tips against a count of all similar pairs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from listing_analytics.llm import short_text_join, tip_duplicates
from listing_analytics.plans import loads, tips
from listing_analytics.schemas import TIP_FEED


@pytest.mark.parametrize("share, frequent", [(60, 2_000), (60, 1), (40, 1)])
def test_only_long_tips_are_joined_as_documents(spark, tmp_path, monkeypatch, share, frequent):
    """Short tips made of the same phrases are all connected through them, which is too much for one task."""
    monkeypatch.setattr(short_text_join, "FREQUENT", frequent)
    monkeypatch.setattr(short_text_join, "ROWS", 300)
    rng = random.Random(7)
    # Made up for the test: tips put together from a few words, and long ones with a part cut off or changed.
    texts = [" ".join(rng.choice("abcd") for _ in range(rng.randrange(1, 16))) for _ in range(500)]
    for _ in range(12):
        long = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([50, 66, 67, 100]))]
        texts += [" ".join(long), " ".join(long[: len(long) * 7 // 10]), " ".join(["new", *long[1:]]), " ".join(long[: len(long) // 2])]
    texts += [texts[0], "", " "]
    feed = [("u", text, "b", 0, None, "tip", "made_up", i) for i, text in enumerate(texts)]
    spark.createDataFrame(feed, TIP_FEED).write.parquet(str(tmp_path / "tip_feed.parquet"))

    def sets(text):
        w = text.split()
        return frozenset(tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2)))

    group, all_sets = list(range(len(texts))), [sets(text) for text in texts]
    for i, a in enumerate(all_sets):
        for j, b in enumerate(all_sets[:i]):
            if group[i] != group[j] and 100 * len(a & b) >= share * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    want = defaultdict(set)
    for i, g in enumerate(group):
        want[g].add(i)

    given = []
    join = tip_duplicates.link_documents
    monkeypatch.setattr(tip_duplicates, "link_documents", lambda docs, **how: given.extend(docs.collect()) or join(docs, **how))
    got = defaultdict(set)
    for row in tip_duplicates.near_duplicate_tips(spark, str(tmp_path), share=share).collect():
        got[row.group_id, row.group_size].add(row.src_line)
    assert all(len(lines) == size for (_, size), lines in got.items())
    assert sorted(map(sorted, got.values())) == sorted(sorted(lines) for lines in want.values() if len(lines) > 1)
    assert given and all(len(sets(row.text)) * 100 >= share * tip_duplicates.SHORT for row in given)
