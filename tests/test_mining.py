"""Sketches, graph resolution and itemsets against exact brute force."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from tiendalake.plans import mining, queries as q, sketches


def test_frequent_itemsets_match_brute_force(spark):
    # Made-up baskets, including a repeated product, a padded id and NULLs.
    rows = [("F1", "A"), ("F1", "B"), ("F1", "C"), ("f1 ", "A"), ("F2", "A"), ("F2", "B"),
            ("F3", "A"), ("F3", " C"), ("F4", "B"), ("F4", "C"), ("F5", "D"), (None, "A"), ("F6", None)]
    lines = spark.createDataFrame(rows, "factura string, producto_id string")
    got = {tuple(r.items): (r.size, r.baskets) for r in mining.frequent_itemsets(lines, 0.4).collect()}
    baskets = {}
    for f, p in rows:
        if f is None or p is None:
            continue
        baskets.setdefault(f.strip().upper(), set()).add(p.strip())
    items = sorted(set().union(*baskets.values()))
    exp = {}
    for k in range(1, len(items) + 1):
        for combo in itertools.combinations(items, k):
            n = sum(1 for b in baskets.values() if set(combo) <= b)
            if n >= 0.4 * len(baskets):
                exp[combo] = (k, n)
    assert got == exp


def test_identity_graph_follows_chains(spark):
    # Made-up ids and documents: 1-2 share D1, 2-3 share D2, 4 alone, 5-6 share D4.
    rows = [(1, "D1"), (2, "D1"), (2, "D2"), (3, "D2"), (4, "D3"), (5, "D4"), (6, "D4"), (6, "D4"),
            (None, "D1"), (7, None)]
    ident = spark.createDataFrame(rows, "cliente_id int, num_documento string")
    got = {r.cliente_id: (r.component, r.size) for r in mining.customer_identity_graph(ident).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 2), 6: (5, 2)}


def test_sketches_within_bounds(spark, landing):
    so = q.silver_orders(spark, landing)
    exact = {r.periodo: r.n for r in so.where("periodo is not null").groupBy("periodo").agg(
        F.countDistinct("cliente_id").alias("n")).collect()}
    approx = {r.periodo: r.customers for r in sketches.approx_distinct_customers(so).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n

    sl = q.silver_lines(spark, landing)
    for r in sketches.approx_line_value_quantiles(sl).collect():
        vals = sorted(x[0] for x in sl.where(F.col("tienda") == r.tienda).where(
            "subtotal is not null and not isnan(subtotal)").select("subtotal").collect())
        assert len(vals) == r.n
        for qq, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(rank - qq * r.n) <= 0.01 * r.n for rank in ranks)


def test_top_products_are_exact_heavy_hitters(spark, landing):
    lines = spark.read.parquet(f"{landing}/order_lines.parquet").select(
        F.trim("Producto_ID").alias("p")).where("p is not null")
    n = lines.count()
    exact = {r.p: r["count"] for r in lines.groupBy("p").count().collect()}
    got = {r.producto_id: r.lines for r in q.approx_top_products(spark, landing).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.005 * n and abs(c - exact[p]) <= 0.001 * n for p, c in got.items())


def test_identity_graph_matches_union_find_on_sample(spark, landing_small):
    ident = q.order_customer_identity(spark, landing_small)
    pairs = [(r.cliente_id, r.num_documento) for r in ident.where(
        "cliente_id is not null and num_documento is not null").select("cliente_id", "num_documento").collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_doc = {}
    for cid, doc in pairs:
        find(cid)
        if doc in by_doc:
            a, b = find(cid), find(by_doc[doc])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_doc[doc] = cid
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    expected = {c: (min(g), len(g)) for g in groups.values() for c in g}
    got = {r.cliente_id: (r.component, r.size) for r in q.customer_identity_graph(spark, landing_small).collect()}
    assert got == expected


def test_frequent_itemsets_match_apriori_on_sample(spark, landing_small):
    rows = spark.read.parquet(f"{landing_small}/order_lines.parquet").select(
        F.upper(F.trim("Factura")).alias("f"), F.trim("Producto_ID").alias("p")
    ).where("f is not null and p is not null").collect()
    baskets = {}
    for r in rows:
        baskets.setdefault(r.f, set()).add(r.p)
    n = len(baskets)
    need = 0.01 * n
    frequent = {}
    level = {frozenset([p]) for b in baskets.values() for p in b}
    while level:
        counted = {s: sum(1 for b in baskets.values() if s <= b) for s in level}
        kept = {s: c for s, c in counted.items() if c >= need}
        frequent.update(kept)
        keys = list(kept)
        level = {a | b for a in keys for b in keys if len(a | b) == len(a) + 1}
    got = {tuple(r.items): r.baskets for r in q.frequent_itemsets(spark, landing_small).collect()}
    assert got == {tuple(sorted(s)): c for s, c in frequent.items()}


def test_identity_graph_follows_a_chain_of_hundreds_of_documents(spark):
    # Made-up chain: customer i shares document i with customer i + 1.
    n = 300
    rows = [(i, f"D{i}") for i in range(1, n + 1)] + [(i + 1, f"D{i}") for i in range(1, n)]
    ident = spark.createDataFrame(rows, "cliente_id int, num_documento string")
    got = {r.cliente_id: (r.component, r.size) for r in mining.customer_identity_graph(ident).collect()}
    assert got == {i: (1, n) for i in range(1, n + 1)}
