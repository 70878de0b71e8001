from datetime import date
from decimal import Decimal
from itertools import combinations
from math import ceil

import pytest

from retailake.operators import baskets

# Made-up baskets with a repeated item and planted associations.
BASKETS = [["A", "B"], ["A", "B", "C"], ["A", "B"], ["A", "C"], ["D"], ["D", "E"], ["B", "A"],
           ["C", "E"], ["A", "B", "D"], ["E"]]


def brute_force_itemsets(data, min_support):
    sets = [set(b) for b in data]
    need = ceil(min_support * len(sets))
    items = sorted(set().union(*sets))
    out = {}
    for k in range(1, len(items) + 1):
        found = False
        for combo in combinations(items, k):
            n = sum(1 for s in sets if set(combo) <= s)
            if n >= need:
                out[combo] = n
                found = True
        if not found:
            break
    return out, len(sets)


@pytest.fixture(scope="module")
def basket_df(spark):
    return spark.createDataFrame([(f"b{i}", sorted(set(b))) for i, b in enumerate(BASKETS)],
                                 "cesta string, items array<string>")


def test_frequent_itemsets_match_brute_force(basket_df):
    got = {tuple(r["items"]): r["freq"] for r in baskets.frequent_itemsets(basket_df, 0.2).collect()}
    expected, _ = brute_force_itemsets(BASKETS, 0.2)
    assert got == expected


def test_rules_thresholds_match_brute_force(basket_df):
    freq, n = brute_force_itemsets(BASKETS, 0.1)
    expected = {}
    for itemset, c in freq.items():
        if len(itemset) < 2:
            continue
        for y in itemset:
            x = tuple(i for i in itemset if i != y)
            conf = c / freq[x]
            lift = conf / (freq[(y,)] / n)
            if conf >= 0.5 and lift > 1.5:
                expected[(x, (y,))] = (conf, lift)
    got = {(tuple(r["antecedent"]), tuple(r["consequent"])): (r["confidence"], r["lift"])
           for r in baskets.association_rules(basket_df, 0.1, 0.5, 1.5).collect()}
    assert got.keys() == expected.keys()
    for k, (conf, lift) in expected.items():
        assert got[k] == pytest.approx((conf, lift))


def test_also_bought_orders_by_confidence(spark):
    rules = spark.createDataFrame([(["A"], ["B"], 0.9, 2.0, 0.1), (["A"], ["C"], 0.9, 3.0, 0.1),
                                   (["A"], ["D"], 0.5, 9.0, 0.1), (["A", "B"], ["E"], 1.0, 9.0, 0.1)],
                                  "antecedent array<string>, consequent array<string>, "
                                  "confidence double, lift double, support double")
    got = [(r["posicion"], r["recomendado"]) for r in baskets.also_bought(rules, 2).orderBy("posicion").collect()]
    assert got == [(1, "C"), (2, "B")]


def test_basket_keys(spark):
    rows = [("WEB", {"order_id": "W1"}, "C1", date(2024, 1, 1), "P2"),
            ("WEB", {"order_id": "W1"}, "C1", date(2024, 1, 1), "P1"),
            ("WEB", {"order_id": "W1"}, "C1", date(2024, 1, 1), "P1"),
            ("APP", {"event_id": "e"}, "C1", date(2024, 1, 1), "P3"),
            ("POS", {"archivo": "f"}, None, date(2024, 1, 1), "P4")]
    df = spark.createDataFrame(rows, "canal string, metadata map<string,string>, cliente_id string, "
                                     "fecha date, producto_id string")
    got = {r["cesta"]: (r["items"], r["num_items"]) for r in baskets.baskets(df).collect()}
    assert got == {"W1": (["P1", "P2"], 2), "C1|2024-01-01": (["P3"], 1)}


def test_recommend_by_profile_matches_brute_force(spark):
    rows = []
    for i, (seg, cust, prod, amount) in enumerate([
            ("oro", "C1", "P1", 100), ("oro", "C2", "P2", 90), ("oro", "C2", "P3", 80),
            ("oro", "C3", "P4", 70), ("oro", "C1", "P5", 60), ("plata", "C4", "P1", 10)]):
        rows.append((f"t{i}", cust, prod, "completado", Decimal(amount), seg))
    silver = spark.createDataFrame(rows, "transaction_id string, cliente_id string, producto_id string, "
                                         "estado string, monto_total decimal(10,2), segmento_cliente string")
    got = {(r["cliente_id"], r["posicion"]): r["producto_id"]
           for r in baskets.recommend_by_profile(silver, 2).collect()}
    assert got == {("C1", 1): "P2", ("C1", 2): "P3", ("C2", 1): "P1", ("C2", 2): "P4",
                   ("C3", 1): "P1", ("C3", 2): "P2"}


def test_recommend_by_browsing_scores_by_best_confidence(spark):
    views = spark.createDataFrame([("u1", "A"), ("u1", "B"), ("u1", "A"), ("u2", "C")],
                                  "user_id string, product_id string")
    lookup = spark.createDataFrame([("A", 1, "B", 0.9, 2.0), ("A", 2, "C", 0.6, 2.0),
                                    ("B", 1, "C", 0.8, 2.0), ("B", 2, "D", 0.6, 2.0),
                                    ("C", 1, "E", 0.7, 2.0)],
                                   "producto_id string, posicion int, recomendado string, "
                                   "confianza double, lift double")
    got = {(r["user_id"], r["posicion"]): (r["producto_id"], r["puntaje"])
           for r in baskets.recommend_by_browsing(views, lookup, 5).collect()}
    assert got == {("u1", 1): ("C", 0.8), ("u1", 2): ("D", 0.6), ("u2", 1): ("E", 0.7)}
