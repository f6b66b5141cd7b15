"""Judges documents by many weak rules whose worth is learned from how they agree.

Each rule looks at one share of the text and votes good or bad, or abstains.
Expectation-maximisation over all documents estimates how often each rule is
right, without labels, and gives each document the probability that it is
good. Everything is done with DataFrame functions; only the table of vote
patterns, of at most 3 to the number of rules, is gone over more than once.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_analytics.session import checkpoint_dir

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_WORDS = 50
#: Different words are counted in blocks of so many, since their share falls with the length of any text.
BLOCK_WORDS = 200
MAX_REPEATED_PERCENT = 50
FIT_STEPS = 15
#: No accuracy below this, so that a rule always counts for what it votes.
LEAST_ACCURACY = 0.75
#: Per rule: a share of the text, up to which share it votes good (None: never), and from which on bad.
RULES = {
    "odd_words": (lambda c: 1 - c["n_plain_words"] / c["n_words"], 0.15, 0.4),
    "no_sentences": (lambda c: 1 - F.least(50 * c["n_sentence_ends"] / c["n_words"], F.lit(1.0)), None, 0.75),
    "symbols": (lambda c: c["n_symbols"] / c["n_words"], None, 0.1),
    "capitals": (lambda c: c["n_capitals"] / c["word_chars"], None, 0.3),
    "exclamations": (lambda c: c["n_exclamations"] / c["n_words"], None, 0.3),
    "repeated_words": (lambda c: c["n_repeat_words"] / c["n_words"], None, 0.35),
    "repeated_lines": (lambda c: c["n_dup_lines"] / c["n_lines"], None, 0.3),
    "few_different_words": (lambda c: 1 - c["n_distinct_words"] / (F.ceil(c["n_words"] / BLOCK_WORDS) * F.least(c["n_words"], F.lit(BLOCK_WORDS))), None, 0.75),
    "long_words": (lambda c: c["word_chars"] / c["n_words"], None, 12.0),
}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that occurs at least twice (compared by a 64-bit hash)."""
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda word, i: F.struct(
        F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))

    def places(ordered: Column) -> Column:
        equal = lambda w, i: F.get(ordered, i)["hash"].eqNullSafe(w["hash"])
        return F.sort_array(F.transform(F.filter(ordered, lambda w, i: equal(w, i - 1) | equal(w, i + 1)), lambda w: w["at"]))

    def cover(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(3)), F.lit(3))),
                           F.lit(0), lambda total, n: total + n)

    return _with(_with(F.sort_array(windows), places), cover)


def different_words(words: Column) -> Column:
    """The different words of each block of the text, summed over all blocks.

    The last block ends with the text and is as long as the others, so it may overlap the one before.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(BLOCK_WORDS))
    last = F.greatest(F.size(words) - BLOCK_WORDS + 1, F.lit(1))
    return F.aggregate(starts, F.lit(0), lambda total, at: total + F.size(F.array_distinct(F.slice(words, F.least(at, last), BLOCK_WORDS))))


def count_features(docs: DataFrame) -> DataFrame:
    """The counts that the rules look at, one row for each document."""
    lines = F.filter(F.split("text", "\n"), lambda line: F.translate(line, SPACES, "") != "")
    split = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .select("doc_id", "text", F.filter(F.split("text", "[ \\t\\n\\x0B\\f\\r]+"), lambda w: w != "").alias("words"),
                     lines.alias("lines")))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.translate("text", SPACES, "")),
        "n_symbols": _count_of(F.col("text"), SYMBOLS),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": _count_of(F.col("text"), CAPITALS),
        "n_exclamations": _count_of(F.col("text"), "!"),
        "n_plain_words": F.size(F.filter("words", lambda w: w.rlike(r"^\p{L}+[.,;:?!]?$"))),
        "n_sentence_ends": F.size(F.filter("words", lambda w: F.right(w, F.lit(1)).isin(".", "?"))),
        "n_distinct_words": different_words(F.col("words")),
    }
    return split.select("doc_id", *[value.cast("long").alias(name) for name, value in counts.items()])


def votes(counted: DataFrame) -> Column:
    """Each rule's vote on a document: 1 for good, -1 for bad, 0 where it abstains."""
    def vote(share: Column, good: float | None, bad: float) -> Column:
        choice = F.when(F.col("n_words") == 0, 0).when(share >= bad, -1)
        return (choice if good is None else choice.when(share <= good, 1)).otherwise(0)

    return F.array(*[vote(share(counted), good, bad) for share, good, bad in RULES.values()])


def chance_of_good(prior: float, accuracies: list[float]) -> Column:
    """Probability that a document is good, given its ``votes``."""
    odds = lambda share: math.log(share / (1 - share))
    weighed = F.zip_with("votes", F.lit([odds(a) for a in accuracies]), lambda vote, weight: vote * weight)
    return 1 / (1 + F.exp(-F.aggregate(weighed, F.lit(odds(prior)), lambda total, x: total + x)))


def fit_rules(patterns: DataFrame) -> tuple[float, list[float]]:
    """The share of good documents, and how often each rule is right when it votes.

    ``patterns`` has the different ``votes`` and the number ``n`` of documents with each.
    """
    prior, accuracies = 0.8, [0.9] * len(RULES)
    for _ in range(FIT_STEPS):
        judged = patterns.select("votes", "n", (F.col("n") * chance_of_good(prior, accuracies)).alias("good"))
        right = F.when(F.col("vote") > 0, F.col("good")).when(F.col("vote") < 0, F.col("n") - F.col("good")).otherwise(0.0)
        sums = {row["rule"]: row for row in judged.select("n", "good", F.posexplode("votes").alias("rule", "vote")).groupBy("rule").agg(
            F.sum("n").alias("n"), F.sum("good").alias("good"), F.sum(right).alias("right"),
            F.sum(F.when(F.col("vote") != 0, F.col("n")).otherwise(0)).alias("voted")).collect()}
        if not sums:
            break
        # Ten made-up votes, nine of them right, keep a rule that hardly ever votes near its first accuracy.
        prior = (sums[0]["good"] + 8) / (sums[0]["n"] + 10)
        accuracies = [max(LEAST_ACCURACY, (sums[i]["right"] + 9) / (sums[i]["voted"] + 10)) for i in range(len(RULES))]
    return prior, accuracies


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts, ``base_failed``, ``quality`` (probability of being good) and ``kept`` for each document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A document
    fails the base check with fewer than 50 words, or if more than half of its
    words are repeated; it is kept if it passes and is more likely good than
    bad. Null and empty texts have no words and fail. Each repeated row counts.
    """
    checkpoint_dir(docs.sparkSession)
    counted = count_features(docs)
    voted = counted.withColumn("votes", votes(counted)).checkpoint()
    patterns = voted.groupBy("votes").agg(F.count("*").alias("n")).coalesce(1).checkpoint()
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    quality = chance_of_good(*fit_rules(patterns))
    return (voted.withColumns({"base_failed": failed, "quality": quality})
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))
