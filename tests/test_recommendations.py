"""Product recommendations against every product weighed for every customer."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from tiendalake.plans.recommendations import product_categories, product_recommendations, purchases


def test_recommendations_match_brute_force(spark):
    rng = random.Random(5)
    category = {f"P{p:02d}": (None, "TE", "PAN")[p % 3] for p in range(40)}
    # Customer 0 has all products but two, customer 1 a single one; most have P00.
    had = {0: set(category) - {"P07", "P31"}, 1: {"P05"}}
    had |= {u: {"P00", *rng.choices(list(category), k=rng.randint(1, 25))} for u in range(2, 30)}
    bought = spark.createDataFrame([(u, p) for u, ps in had.items() for p in ps], "cliente_id int, producto_id string")
    categories = spark.createDataFrame(list(category.items()), "producto_id string, categoria string")
    got = {}
    for r in product_recommendations(bought, categories, products=10, prior=3.0).orderBy("cliente_id", "rank").collect():
        assert r.rank == len(got.setdefault(r.cliente_id, [])) + 1
        got[r.cliente_id].append((r.producto_id, r.score))

    buyers = Counter(p for ps in had.values() for p in ps)
    per_category, total = Counter(), sum(buyers.values())
    for p, n in buyers.items():
        per_category[category[p]] += n
    for u, ps in had.items():
        own = Counter(category[p] for p in ps)
        scores = {p: (own[c] + 3 * per_category[c] / total) / (len(ps) + 3) * buyers[p] / per_category[c]
                  for p, c in category.items() if p not in ps and buyers[p]}
        best = sorted(scores.values(), reverse=True)[:10]
        assert [s for _, s in got[u]] == pytest.approx(best)
        assert len({p for p, _ in got[u]}) == len(best) and all(s == pytest.approx(scores[p]) for p, s in got[u])


def test_purchases_ignore_case_repeats_and_missing_values(spark):
    orders = spark.createDataFrame(
        [(1, "F1", dt.date(2025, 1, 2)), (1, "F1", dt.date(2025, 1, 1)), (2, "F2", None), (None, "F1", None), (3, None, None)],
        "cliente_id int, factura string, fecha_orden date")
    lines = spark.createDataFrame(
        [(" f1", "A ", "Te"), ("F1", "A", " te"), ("F2", "A", "Pan"), ("f2", None, "Pan"), (None, "B", None)],
        "factura string, producto_id string, categoria string")
    assert sorted(map(tuple, purchases(orders, lines).collect())) == [(1, "A", dt.date(2025, 1, 1)), (2, "A", None)]
    assert [r.cliente_id for r in purchases(orders, lines, before=dt.date(2025, 1, 2)).collect()] == [1]
    assert sorted(map(tuple, product_categories(lines).collect())) == [("A", "TE"), ("B", None)]


def test_no_purchases_give_no_recommendations(spark):
    none = spark.createDataFrame([], "cliente_id int, producto_id string, categoria string")
    assert product_recommendations(none.drop("categoria"), none.drop("cliente_id")).count() == 0


def test_purchases_are_dealt_by_customer_once(spark):
    bought = spark.createDataFrame([(u, f"P{p}") for u in range(5) for p in range(u + 1)], "cliente_id int, producto_id string")
    categories = spark.createDataFrame([(f"P{p}", "TE") for p in range(5)], "producto_id string, categoria string")
    plan = product_recommendations(bought, categories)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(cliente_id") == 1
