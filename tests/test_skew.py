"""Lookups in which few keys hold most rows."""

import pytest

from kitchenledger.operators import skew


@pytest.mark.parametrize("how", ["inner", "left"])
def test_frequent_and_rare_keys_are_joined_alike(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "FREQUENT", 10)
    rows = spark.createDataFrame([(k, 1 if k % 3 else k) for k in range(90)] + [(90, None)], "id long, key long")
    lookup = [(key, f"name {key}", 60 if key == 1 else 1) for key in range(0, 60)]
    joined = skew.join_unevenly(rows, spark.createDataFrame(lookup, "key long, name string, n long"), "key", "n", 90, how)
    names = {key: name for key, name, _ in lookup}
    expected = [(r.key, r.id, names.get(r.key)) for r in rows.collect() if how == "left" or r.key in names]
    assert joined.columns == ["key", "id", "name"] and sorted(map(tuple, joined.collect()), key=str) == sorted(expected, key=str)
