"""Geographic jobs against an all-pairs brute force on the small tables."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from listing_analytics.plans import geo

R = 6_371_008.8


def hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dl = math.radians(b[1] - a[1])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(1.0, h)))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def located(request, data_root):
    source = f"{data_root}/{request.param}"
    b = pd.read_parquet(f"{source}/business_feed.parquet")
    b = b[b.business_id.notna() & (b.business_id != "")].sort_values(["src_file", "src_line"])
    b = b.drop_duplicates("business_id", keep="last").fillna({"latitude": 0.0, "longitude": 0.0})
    b = b[(b.latitude != 0) | (b.longitude != 0)]
    return source, list(zip(b.business_id, b.latitude, b.longitude))


def test_pairs_within(spark, located):
    source, pts = located
    want = set()
    for i, (a, la, lo) in enumerate(pts):
        for b, lb, lob in pts[i + 1:]:
            if hav((la, lo), (lb, lob)) <= 50.0:
                want.add(tuple(sorted((a, b))))
    got = {(r.business_id_a, r.business_id_b) for r in geo.businesses_within_distance(spark, source).collect()}
    assert got == want


def test_nearest(spark, located):
    source, pts = located
    if len(pts) > 2500:
        pytest.skip("all-pairs check is for the small tables")
    got = {}
    for r in geo.nearest_businesses(spark, source).collect():
        got.setdefault(r.business_id, {})[r.rank] = (r.neighbor_id, r.distance_m)
    assert set(got) == {p[0] for p in pts}
    for a, la, lo in pts:
        dists = sorted((hav((la, lo), (lb, lob)), b) for b, lb, lob in pts if b != a)[:5]
        mine = [got[a][k] for k in sorted(got[a])]
        assert len(mine) == len(dists)
        for (d, _), (_, dm) in zip(dists, mine):
            assert abs(d - dm) <= 1e-6 * max(d, 1.0)
