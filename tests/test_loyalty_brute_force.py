"""Loyalty queries against plain-Python versions on generated small tables.

Generated rows mix case and space variants of ids, NULL dates, unknown products,
products sharing a name, a NULL price and repeated or NULL-dated memberships.
"""

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.plans import loyalty

MENU = [(1, "sushi", 10), (2, "curry", 15), (3, "sushi", 18), (4, "ramen", None)]
PRICE = {p: (n, c) for p, n, c in MENU}
IDS = ["A", " a", "B", "b ", "C", " c"]
DAY0 = dt.date(2021, 1, 1)

dates = st.one_of(st.none(), st.integers(0, 20).map(lambda d: DAY0 + dt.timedelta(days=d)))
purchases = st.lists(st.tuples(st.sampled_from(IDS), dates, st.sampled_from([1, 2, 3, 4, 9, None])),
                     min_size=1, max_size=30)
memberships = st.lists(st.tuples(st.sampled_from(IDS), dates), max_size=6)


def canon(c):
    return c.strip().upper()


def members_of(ms):
    out = {}
    for c, d in ms:
        if d is not None:
            out[canon(c)] = min(d, out.get(canon(c), d))
    return out


def frames(spark, ps, ms):
    p = spark.createDataFrame(ps, "customer_id string, order_date date, product_id bigint")
    m = spark.createDataFrame(MENU, "product_id bigint, product_name string, price int")
    j = spark.createDataFrame(ms, "customer_id string, join_date date")
    return p, m, j


@settings(max_examples=12, deadline=None)
@given(purchases)
def test_first_item_and_favourites(spark, ps):
    p, m, _ = frames(spark, ps, [])
    first = {}
    counts = defaultdict(Counter)
    for c, d, pid in ps:
        if pid in PRICE:
            counts[canon(c)][PRICE[pid][0]] += 1
            if d is not None:
                first[canon(c)] = min((d, pid), first.get(canon(c), (d, pid)))
    got = {r.customer_id: (r.first_date, r.product_id, r.product_name)
           for r in loyalty.first_item(p, m).collect()}
    assert got == {c: (d, pid, PRICE[pid][0]) for c, (d, pid) in first.items()}
    fav = set()
    for c, cnt in counts.items():
        top = max(cnt.values())
        fav |= {(c, name, top) for name, n in cnt.items() if n == top}
    got = {(r.customer_id, r.product_name, r.purchases) for r in loyalty.favourite_items(p, m).collect()}
    assert got == fav


@settings(max_examples=12, deadline=None)
@given(purchases, memberships)
def test_promo_points_and_spend_split(spark, ps, ms):
    p, m, j = frames(spark, ps, ms)
    joined = members_of(ms)
    cut = DAY0 + dt.timedelta(days=15)
    points = defaultdict(int)
    seen, priced = set(), set()
    split = {c: [0, 0, 0, 0] for c in joined}
    for c, d, pid in ps:
        c = canon(c)
        if c not in joined or pid not in PRICE or d is None:
            continue
        name, price = PRICE[pid]
        before = d < joined[c]
        split[c][0 if before else 2] += 1
        split[c][1 if before else 3] += price or 0
        if d <= cut:
            seen.add(c)
            if price is not None:
                priced.add(c)
                week = joined[c] <= d <= joined[c] + dt.timedelta(days=6)
                points[c] += price * (20 if week or name == "sushi" else 10)
    got = {r.customer_id: r.points for r in loyalty.promo_points(p, m, j, cut_off=cut).collect()}
    # A member whose counted purchases all have NULL prices gets NULL points.
    assert got == {c: (points[c] if c in priced else None) for c in seen}
    got = {r.customer_id: (r.join_date, r.before_items, r.before_spent, r.after_items, r.after_spent)
           for r in loyalty.member_spend_split(p, m, j).collect()}
    assert got == {c: (joined[c], *v) for c, v in split.items()}
