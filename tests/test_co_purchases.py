"""Counting of co-purchased products in slices."""

from collections import Counter

import pyarrow as pa

from storelens.operators import co_purchases, features


def test_pairs_are_counted_before_any_shuffle(spark):
    baskets = spark.createDataFrame([(f"c{c}", f"p{p}") for c in range(5) for p in range(c, 9)], "customer_id string, product_id string")
    pairs = features.co_purchase_pairs(baskets, ["product_id"], slice_size=3)
    assert "hashpartitioning(a_product_id" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert {(r[0], r[1]): r[2] for r in pairs.collect()} == {
        (f"p{a}", f"p{b}"): min(a, b, 4) + 1 for a in range(9) for b in range(9) if a != b}


def test_lift_needs_no_join_of_pairs(spark):
    baskets = spark.createDataFrame([("c1", "p1"), ("c1", "p2"), ("c2", "p1")], "customer_id string, product_id string")
    lift = features.basket_lift(None, baskets=baskets)
    assert "Join" not in lift._jdf.queryExecution().executedPlan().toString().split("FlatMapGroupsInArrow")[0]
    assert sorted(tuple(r) for r in lift.collect()) == [("p1", "p2", 1, 2, 1, 2, 1.0), ("p2", "p1", 1, 1, 2, 2, 1.0)]


def test_small_chunks_count_the_same_pairs(monkeypatch):
    baskets = [["p1", "p2", "p3"], ["p2", "p3"], ["p3", "p4"], ["p2", "p3", "p4"]]
    sizes = Counter(p for basket in baskets for p in basket)
    customers = [[sizes[p] for p in basket] for basket in baskets]
    table = pa.table({"a": baskets, "b": baskets, "a_customers": customers, "b_customers": customers})
    monkeypatch.setattr(co_purchases, "CHUNK", 4)
    rows = [tuple(row.values()) for batch in co_purchases.count_pairs(table, None) for row in batch.to_pylist()]
    common = Counter((a, b) for basket in baskets for a in basket for b in basket if a != b)
    assert sorted(rows) == sorted((a, b, n, sizes[a], sizes[b]) for (a, b), n in common.items())
    strongest = [tuple(row.values())[:2] for batch in co_purchases.count_pairs(table, 1) for row in batch.to_pylist()]
    assert sorted(strongest) == [("p1", "p2"), ("p1", "p3"), ("p2", "p3"), ("p3", "p2"), ("p4", "p3")]


def test_recommendations_bring_the_lift_of_their_pairs(spark):
    baskets = spark.createDataFrame([(f"c{c}", f"p{p}", f"name {p}", "A") for c in range(9) for p in range(6) if (c * p + c) % 4 < 2],
                                    "customer_id string, product_id string, product_name string, category string")
    lift = {tuple(r[:2]): r.lift for r in features.basket_lift(None, baskets=baskets.select("customer_id", "product_id")).collect()}
    found = features.recommendations_with_lift(None, k=2, baskets=baskets).collect()
    assert found and all(r.lift == lift[r.product_id, r.recommended_product_id] for r in found)


def test_customer_scores_add_up_the_given_counts(spark):
    baskets = spark.createDataFrame([("c1", "p1"), ("c1", "p2"), ("c2", "p3")], "customer_id string, product_id string")
    recommended = spark.createDataFrame([("p1", "p3", 5), ("p2", "p3", 2), ("p2", "p1", 9)],
                                        "product_id string, recommended_product_id string, common_customer_count long")
    assert [tuple(r) for r in features.customer_recommendations(recommended, baskets).collect()] == [("c1", 1, "p3", 7)]
