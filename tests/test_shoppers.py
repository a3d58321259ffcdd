"""Carts, searches and audiences on hand-made events, with hot sessions and numbers beyond their types."""

import ipaddress
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickloom.operators import accounts, audience, carts, customers, metrics, propensity, searches
from clickloom.plans import batch
from clickloom.schema import EVENT_SCHEMA

HOUR = 3_600_000


def made(spark, rows):
    """Made-up events from (event_id, session, type, time, payload), all by one shopper."""
    return spark.createDataFrame(
        [(i, "u", s, kind, t, 0, None, None, None, payload) for i, s, kind, t, payload in rows], EVENT_SCHEMA
    )


def test_order_lines_follow_checkouts_over_hours(spark):
    cart = lambda sku, q="1", p="2.50": {"sku": sku, "quantity": q, "price": p}
    rows = [
        ("a", "s", "add_to_cart", 10, cart("x", "2")),
        ("b", "s", "add_to_cart", 3 * HOUR, cart("x", " 3 ", "N/A")),
        ("b", "s", "add_to_cart", 3 * HOUR, cart("x", " 3 ", "N/A")),
        ("c", "s", "checkout", 5 * HOUR, {"sku": "never carted"}),
        ("d", "s", "checkout", 5 * HOUR, {}),
        ("e", "s", "add_to_cart", 5 * HOUR, cart("y", "two")),
        ("f", "s", "add_to_cart", 9 * HOUR, {"quantity": "1"}),
        ("g", "s", "checkout", 9 * HOUR, {}),
        ("h", "s", "add_to_cart", 9 * HOUR, cart("z")),
        ("i", "other", "checkout", 9 * HOUR + 1, {}),
    ]
    got = {(r.order_id, r.product_id): (r.units, r.line_value and str(r.line_value)) for r in carts.order_lines(made(spark, rows)).collect()}
    assert got == {("c", "x"): (5, "5.00"), ("g", "y"): (0, None)}
    left = carts.abandoned_carts(made(spark, rows), F.timestamp_millis(F.lit(9 * HOUR + 1_800_001)))
    assert [(r.session_id, r.product_id, r.units) for r in left.collect()] == [("s", "z", 1)]
    assert carts.abandoned_carts(made(spark, rows), F.timestamp_millis(F.lit(9 * HOUR + 1_800_000))).isEmpty()


def test_hot_session_orders_match_a_plain_loop(spark):
    rng = random.Random(5)
    rows = [
        (f"e{i:05d}", "hot", rng.choice(["add_to_cart"] * 9 + ["checkout"]), rng.randrange(200 * HOUR), {"sku": f"p{rng.randrange(5)}", "quantity": "1"})
        for i in range(20_000)
    ]
    want, cart = {}, Counter()
    for i, _, kind, _, payload in sorted(rows, key=lambda r: (r[3], r[0])):
        if kind == "checkout":
            want |= {(i, sku): n for sku, n in cart.items()}
            cart = Counter()
        else:
            cart[payload["sku"]] += 1
    assert {(r.order_id, r.product_id): r.units for r in carts.order_lines(made(spark, rows)).collect()} == want


@pytest.mark.parametrize("block", [3, 256])
def test_pairs_of_baskets_in_blocks_match_a_plain_loop(spark, block):
    rng = random.Random(block)
    held = {s: set(rng.sample(range(60), rng.choice([1, 2, 5, 40]))) for s in range(30)}
    items = spark.createDataFrame([(s, f"p{i}") for s, own in held.items() for i in own], "s int, item string")
    want = Counter((f"p{a}", f"p{b}") for own in held.values() for a in own for b in own if a != b)
    assert {(r.item, r.other): r.together for r in carts.pair_counts(items, ["s"], "item", block).collect()} == want


def test_one_session_with_very_many_products_spreads_over_tasks(spark):
    rows = spark.range(2_000).select(
        F.lit("u").alias("user_id"), F.lit("s").alias("session_id"), F.lit("add_to_cart").alias("event_type"), F.lit("").alias("user_agent"),
        F.create_map(F.lit("sku"), F.format_string("p%04d", "id")).alias("payload"),
    )
    got = carts.carted_together(rows)
    assert got.count() == 20_000
    assert [r.other_product_id for r in got.where("product_id = 'p0003'").orderBy("rank").collect()] == [f"p{i:04d}" for i in range(11) if i != 3]


def test_search_spans_cross_hours_and_blank_searches_end_them(spark):
    q = lambda text: {"search_query": text}
    rows = [
        ("0", "s", "page_view", 1, {"sku": "x"}),
        ("1", "s", "search", 2, q(" Red   SHOES ")),
        ("2", "s", "page_view", 2 * HOUR, {}),
        ("3", "s", "add_to_cart", 4 * HOUR, {}),
        ("4", "s", "search", 5 * HOUR, q("red shoes")),
        ("4", "s", "search", 5 * HOUR, q("red shoes")),
        ("5", "s", "search", 5 * HOUR, q("  ")),
        ("6", "s", "page_view", 6 * HOUR, {"sku": "x"}),
        ("7", "s", "search", 7 * HOUR, q("hat")),
        ("8", "s", "page_view", 9 * HOUR, {"sku": "x"}),
    ]
    got = {r[0]: tuple(r)[1:] for r in searches.search_click_through(made(spark, rows)).collect()}
    assert got == {"red shoes": (2, 0, 1, 0.0), "hat": (1, 1, 0, 1.0)}


def test_id_bitmaps_merge_exactly(spark, monkeypatch):
    monkeypatch.setattr(audience, "BITMAP_BITS", 64)
    rng = random.Random(1)
    rows = [(d, g, f"u{rng.randrange(3_000)}" if rng.random() < 0.99 else None) for d in range(3) for g in "ab" for _ in range(2_000)]
    frame = spark.createDataFrame(rows, "d int, g string, u string")
    marks = audience.id_bitmaps(frame, ["d", "g"], F.col("u"))
    for keys in (["d", "g"], ["g"]):
        want = defaultdict(set)
        for d, g, u in rows:
            want[(d, g) if len(keys) == 2 else (g,)].add(u)
        assert {tuple(r)[:-1]: r.n for r in audience.count_ids(marks, keys, "n").collect()} == {k: len(v - {None}) for k, v in want.items()}


def test_numbers_beyond_their_types_are_null(spark, scratch):
    most, nines = "9223372036854775807", "9" * 26
    rows = [
        ("a", "s", "add_to_cart", 1, {"sku": "x", "quantity": most, "price": "9" * 16}),
        ("b", "s", "add_to_cart", 2, {"sku": "x", "quantity": most, "price": "9" * 16}),
        ("c", "s", "add_to_cart", 60_001, {"sku": "x", "quantity": "-" + most}),
        ("d", "s", "checkout", 60_002, {"cart_value": nines}),
        ("e", "s", "checkout", 60_003, {"cart_value": nines}),
        ("f", "s", "checkout", 120_000, {"cart_value": "5"}),
    ]
    events = made(spark, rows)
    stock = spark.createDataFrame([("x", 1)], "product_id string, units_in_stock long")
    burn = metrics.inventory_burn(events, stock).orderBy("window_start").collect()
    assert [(r.units_carted, r.running_units, r.remaining_units) for r in burn] == [(None, None, None), (-int(most), int(most), 1 - int(most))]
    assert [r.gmv and int(r.gmv) for r in metrics.gmv_by_minute(events).orderBy("window_start").collect()] == [None, 5]
    line = carts.order_lines(events).first()
    assert line.units == int(most) and line.line_value is None
    events.write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema(EVENT_SCHEMA).parquet(f"{scratch}/in")
    for name, frame in (("units", metrics.carted_units(stream, watermark="5 minutes")), ("gmv", metrics.gmv_by_minute(stream, watermark="5 minutes"))):
        query = frame.writeStream.format("memory").queryName(name).outputMode("complete").trigger(availableNow=True).start()
        query.awaitTermination()
    assert spark.table("units").where("units_carted is null").count() == 1
    assert spark.table("gmv").where("gmv is null").count() == 1


def shopper_rows(spark, rows):
    """Made-up events from (event_id, user, session, type, time, address, agent, payload)."""
    return spark.createDataFrame([(i, u, s, kind, t, t, ip, agent, None, payload) for i, u, s, kind, t, ip, agent, payload in rows], EVENT_SCHEMA)


def groups_by_plain_loop(rows):
    """{user: (group, users, addresses, is_bot)} by merging sets of users."""
    users, bots = defaultdict(set), defaultdict(bool)
    for user, address, bot in rows:
        bots[user] |= bot
        if address is not None:
            users[address].add(user)
    group = {u: {u} for found in users.values() for u in found}
    for found in users.values():
        merged = set().union(*(group[u] for u in found))
        for u in merged:
            group[u] = merged
    held = Counter(min(group[next(iter(found))]) for found in users.values())
    return {u: (min(g), len(g), held[min(g)], bots[u]) for u, g in group.items()}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_linked_accounts_match_a_plain_loop(spark, request, which):
    tables = request.getfixturevalue(which)
    seen = []
    for r in batch.read_click_events(spark, tables).where("user_id != ''").select("user_id", "ip_address", "user_agent").distinct().collect():
        try:
            parts = [int(x) for x in r.ip_address.split(".")] if re.fullmatch(r"[0-9]+(\.[0-9]+){3}", r.ip_address or "", re.A) else [256]
            address = ipaddress.IPv4Address(bytes(parts))
        except ValueError:
            address = None
        inner = ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16", "127.0.0.0/8")
        if address and any(address in ipaddress.ip_network(n) for n in inner):
            address = None
        bot = any(t in (r.user_agent or "").lower() for t in ("bot", "crawler", "spider", "scrape", "headless"))
        seen.append((r.user_id, address, bot))
    got = {r.user_id: tuple(r)[1:] for r in batch.linked_accounts(spark, tables).collect()}
    assert got == groups_by_plain_loop(seen)


def test_long_chains_of_accounts_are_one_group(spark):
    chain = [(f"e{i}{s}", f"u{(i + s) * 37 % 101:03d}", "s", "search", 0, f"9.9.9.{i}", "Googlebot" if i == 50 else None, None) for i in range(100) for s in (0, 1)]
    alone = [("x", "zed", "s", "search", 0, "8.8.8.8", None, None), ("y", "inner", "s", "search", 0, "10.0.0.1", None, None), ("z", "zed", "s", "search", 0, "08.8.8.8", None, None)]
    got = {r.user_id: tuple(r)[1:] for r in accounts.linked_accounts(accounts.account_addresses(shopper_rows(spark, chain + alone))).collect()}
    assert got.pop("zed") == ("zed", 1, 1, False)
    assert len(got) == 101 and {g[:3] for g in got.values()} == {("u000", 101, 100)} and sum(g[3] for g in got.values()) == 2


def test_customer_grades_of_ties_and_unreadable_amounts(spark):
    value = {"a": "N/A", "b": "10", "c": "10.00", "d": "10", "e": "-3", "f": "9" * 26, "g": "7"}
    rows = [(u, u, u, "checkout", 5, None, None, {"cart_value": v}) for u, v in value.items()]
    rows += [("again", "b", "b", "checkout", 10_005, None, None, {"cart_value": "10"}), ("bot", "b", "b", "checkout", 99_999, None, "a Bot", {"cart_value": "1"})]
    got = {r.user_id: r for r in customers.customer_segments(customers.customer_orders(shopper_rows(spark, rows))).collect()}
    # Lower values: a 0, e 1, g 2, b c d 3, f 6 of 7.
    assert {u: r.value_score for u, r in got.items()} == {"a": 1, "e": 1, "g": 2, "b": 3, "c": 3, "d": 3, "f": 5}
    assert {(r.orders, r.recency_score, r.frequency_score) for r in got.values()} == {(1, 1, 1)}
    assert customers.customer_segments(customers.customer_orders(shopper_rows(spark, []))).isEmpty()


def test_propensity_learns_from_the_past_only(spark, scratch):
    """Made-up sessions: those that carted buy ten minutes after the lookup, nine times in ten."""
    rng, rows, asked = random.Random(3), [], []
    for i in range(1_500):
        t, carted = i * 60_000, i % 3 == 0
        rows.append((f"a{i}", "u", f"s{i}", "add_to_cart" if carted else "page_view", t, None, None, {}))
        if carted and rng.random() < 0.9:
            rows.append((f"b{i}", "u", f"s{i}", "checkout", t + 660_000, None, None, {}))
        asked += [(2 * i, f"s{i}", t + 60_000), (2 * i + 1, f"s{i}", t + 60_000)]
    events = shopper_rows(spark, rows)
    requests = spark.createDataFrame(asked, "request_id long, session_id string, t long").select("request_id", "session_id", F.timestamp_millis("t").alias("requested_at"))
    split = F.timestamp_millis(F.lit(1_000 * 60_000))
    propensity.train_propensity(events, requests, split, f"{scratch}/model")
    got = propensity.purchase_propensity(events, requests.where(F.col("requested_at") >= split), f"{scratch}/model").collect()
    assert len(got) == 2 * 501
    by_session = defaultdict(set)
    for r in got:
        by_session[r.session_id].add(r.propensity)
        assert (r.propensity > 0.8) if int(r.session_id[1:]) % 3 == 0 else (r.propensity < 0.05)
    assert all(len(p) == 1 for p in by_session.values())
    # Nothing known before the split: a model all the same.
    propensity.train_propensity(events, requests, F.timestamp_millis(F.lit(0)), f"{scratch}/empty")
    assert all(0 < r.propensity < 1 for r in propensity.purchase_propensity(events, requests, f"{scratch}/empty").collect())


def test_purchases_at_the_edges_of_the_period(spark):
    events = shopper_rows(spark, [(str(t), "u", "s", "checkout", t, None, None, {}) for t in (0, 4 * HOUR)])
    times = {0: False, 4 * HOUR - 1_800_001: False, 4 * HOUR - 1_800_000: True, 4 * HOUR - 1: True, 4 * HOUR: False}
    requests = spark.createDataFrame([(i, "s", t) for i, t in enumerate(times)], "request_id long, session_id string, t long")
    got = propensity.purchases_after(events, requests.withColumn("requested_at", F.timestamp_millis("t"))).orderBy("request_id").collect()
    assert [r.purchased for r in got] == list(times.values())
