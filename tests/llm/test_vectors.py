"""Vector search and near-duplicate vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from storemart.llm.vector_duplicates import vector_duplicates
from storemart.llm.vector_search import top_products

NAN = float("nan")


@pytest.mark.parametrize("spread", [0.0, 2.0])
def test_search_equals_brute_force(spark, spread):
    rng = np.random.default_rng(8)
    rows = (rng.normal(size=(3000, 12)) * np.exp(spread * rng.normal(size=(3000, 1))) * 50).astype(int)
    rows[10:20] = rows[10]  # ties
    rows[30] = 0
    frame = spark.createDataFrame([(i, r.tolist(), 0) for i, r in enumerate(rows)],
                                  "vec_id long, vector array<long>, score int")
    found = top_products(frame, frame.where("vec_id % 10 = 0"), 7).toPandas()
    for q, own in found.groupby("query_id"):
        scores = rows @ rows[q]
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:7]
        own = own.sort_values("rank")
        assert own["vec_id"].tolist() == order and own["score"].tolist() == scores[order].tolist()
    assert found["query_id"].nunique() == 300
    assert top_products(frame.limit(0), frame.limit(0)).collect() == []


def test_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 24))
    rows = np.repeat(centres, 6, axis=0) + rng.normal(size=(240, 24)) * rng.choice([0, 0.05, 0.15], (240, 1))
    labels = rng.integers(0, 2, 240)
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(240, dtype=bool)
    component = np.arange(240)
    for _ in range(240):
        component = np.minimum(component, np.where(linked, component, 240).min(axis=1))
    odd = [(900, None, 1), (901, [], 1), (902, [0.0] * 24, 1), (903, [NAN] * 24, 1), (904, [None] * 24, 1),
           (905, rows[0].tolist(), None), (None, rows[0].tolist(), 1), (906, [1.0], 1)]
    frame = spark.createDataFrame([(i, r.tolist(), int(k)) for i, (r, k) in enumerate(zip(rows, labels))] + odd,
                                  "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r for r in vector_duplicates(frame).collect()}
    assert len(found) == 248
    assert [found[i]["n_links"] for i in range(240)] == linked.sum(axis=1).tolist()
    assert [found[i]["component_id"] for i in range(240)] == component.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in [*range(900, 907), None])
    assert vector_duplicates(frame.limit(0)).collect() == []
