"""Iterative graph operators on DataFrames.

Each iteration is a join and a grouped aggregation, so a hub node is
reduced on the map side; the state is checkpointed every round to the
session's checkpoint folder, which keeps the plan short and lets a lost
executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.operators.keyed import LARGE_GROUP, join_groups
from listing_analytics.session import checkpoint_dir


def _point_to_least(edges: DataFrame, larger: bool, hubs: int | None = None) -> DataFrame:
    """Replaces each node's edges by edges to its least neighbour: those to larger nodes, or those to smaller ones.

    With ``hubs``, the edges of a node that has more than so many are not gathered in one task.
    """
    turned = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    around = edges.unionByName(turned) if larger else edges.unionByName(turned).filter("dst < src")
    least = (around.groupBy("src").agg(F.min("dst").alias("_least"), F.count("*").alias("_n"))
             .select("src", F.least("src", "_least").alias("_least"), "_n"))
    linked = around.join(least, "src") if hubs is None else join_groups(around, least, "src", "_n", hubs)
    moved = linked.filter("dst > src").select(F.col("dst").alias("src"), F.col("_least").alias("dst"))
    if not larger:
        moved = (linked.select(F.col("dst").alias("src"), F.col("_least").alias("dst"))
                 .unionByName(least.select("src", F.col("_least").alias("dst"))))
    return moved.filter("src != dst").distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, hubs: int = LARGE_GROUP) -> DataFrame:
    """Label every node with the least node id of its connected group.

    ``nodes`` has ``id``; ``edges`` has ``src`` and ``dst`` (undirected).
    Each round points every node's larger neighbours, then its smaller ones,
    to the least node around it. This keeps groups whole and shortens paths by
    a factor, so the rounds grow with the logarithm of the longest path. It
    runs until a round changes no edge.

    The edges are stored first: a round reads them many times, and its plan
    would hold as many copies of all the steps that led to them. Where there
    are enough edges for a node to have more than ``hubs``, those of such nodes stay spread over tasks.
    """
    checkpoint_dir(nodes.sparkSession)
    edges = edges.select("src", "dst").filter("src != dst").distinct().checkpoint()
    before, n = None, edges.count()
    while True:
        if n > hubs:
            edges = _point_to_least(_point_to_least(edges, True, hubs).checkpoint(), False, hubs).checkpoint()
        else:
            edges = _point_to_least(_point_to_least(edges, larger=True), larger=False).checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst")), F.sum(F.hash("src", "dst").cast("long"))).first()
        if now == before:
            break
        before, n = now, now[0]
    labels = edges.select(F.col("src").alias("id"), F.col("dst").alias("_to"))
    return (nodes.select("id").distinct().join(labels, "id", "left")
            .select("id", F.coalesce("_to", "id").alias("label")))


def bipartite_pagerank(pairs: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_rounds: int = 300) -> DataFrame:
    """PageRank of items in the graph linking two items when the same users touch both.

    ``pairs`` holds (``user``, ``item``) rows. The item graph weight w(a, b) is
    the number of users linked to both a and b, and W(a) their sum. Dangling
    items (W = 0) spread their score evenly, so all items get the same ``base``.
    With x(a) = score(a) / W(a) the others solve W(b) x(b) - damping * sum of
    w(a, b) x(a) = base. These equations are symmetric, so conjugate gradients
    settle them in far fewer rounds than passing scores on would.

    Instead of building item pairs, each round sums through the users: with
    S(u) = sum of p over u's items, the sum of w(a, b) p(a) is the sum of S(u)
    over b's users minus deg(b) * p(b). Users of one item add nothing and are
    left out. Returns ``item`` and ``score``, or raises an error if passing the
    scores on once more would still change them by ``tol`` after ``max_rounds``.
    """
    checkpoint_dir(pairs.sparkSession)
    pairs = pairs.select("user", "item").distinct().checkpoint()
    users = pairs.groupBy("user").agg(F.count("*").alias("k")).filter("k > 1").checkpoint().withColumn("u", F.monotonically_increasing_id())
    items = pairs.select("item").distinct().checkpoint().withColumn("i", F.monotonically_increasing_id())
    links = pairs.join(users, "user").join(items, "item").select("u", "i", "k").checkpoint()
    state = links.groupBy("i").agg(F.count("*").alias("deg"), F.sum(F.col("k") - 1).alias("w")).checkpoint()
    n, linked = items.count(), state.count()
    base = (1.0 - damping) / max(n - damping * (n - linked), 1)
    # Both lie where a round needs them, so that it only shuffles sums.
    by_item, by_user = (links.select("u", "i").repartition(key).checkpoint() for key in ("i", "u"))
    state = state.select("i", "deg", "w", F.lit(0.0).alias("x"), F.lit(base).alias("r"), (base / F.col("w")).alias("p"))
    x, r, p, q, w = (F.col(c) for c in "xrpqw")
    for _ in range(max_rounds if linked else 0):
        per_user = by_item.join(state.select("i", "p"), "i").groupBy("u").agg(F.sum("p").alias("s"))
        received = by_user.join(per_user, "u").groupBy("i").agg(F.sum("s").alias("s"))
        state = (state.join(received, "i").withColumn("q", w * p - damping * (F.col("s") - F.col("deg") * p)).drop("s").checkpoint())
        change, rr, pq, rq, qq = state.agg(F.sum(F.abs(r)), F.sum(r * r / w), F.sum(p * q), F.sum(r * q / w), F.sum(q * q / w)).first()
        if change < tol:
            break
        step = rr / pq
        turn = max(0.0, 1 - 2 * step * rq / rr + step * step * qq / rr)
        rest = r - step * q
        state = state.select("i", "deg", "w", (x + step * p).alias("x"), rest.alias("r"), (rest / w + turn * p).alias("p"))
    else:
        if linked:
            raise RuntimeError(f"scores still change by {change} after {max_rounds} rounds")
    return items.join(state, "i", "left").select("item", F.coalesce(w * x, F.lit(base)).alias("score"))
