"""Lasting keys and changed rows between refreshes, on rows made up for the tests."""

from decimal import Decimal

import pytest

from shopstar.plans import changes
from shopstar.sources import sinks


def ids(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "entity_id long")


def keys(df):
    return {(r["table_name"], r["entity_id"]): (r["surrogate_key"], r["status"]) for r in df.collect()}


def test_known_ids_keep_their_keys(spark, tmp_path):
    store = str(tmp_path)
    first = keys(changes.refresh_keys({"a": ids(spark, 30, 10, 20, 10), "b": ids(spark, 5)}, store))
    assert first == {("a", 10): (1, "new"), ("a", 20): (2, "new"), ("a", 30): (3, "new"), ("b", 5): (1, "new")}
    later = {"a": ids(spark, 25, 10, 30, 5, 5)}
    expected = {("a", 10): (1, "kept"), ("a", 20): (2, "gone"), ("a", 30): (3, "kept"), ("a", 5): (4, "new"), ("a", 25): (5, "new")}
    assert keys(changes.refresh_keys(later, store)) == expected
    again = keys(changes.refresh_keys(later, store))
    assert {i: key for i, (key, _) in again.items()} == {i: key for i, (key, _) in expected.items()}
    # An id that returns finds its old key; tables that take no part keep theirs.
    assert keys(changes.refresh_keys({"a": ids(spark, 20)}, store))["a", 20] == (2, "kept")
    assert keys(changes.read_keys(spark, store, ["b"])) == {("b", 5): (1, "new")}


def test_a_stop_keeps_the_stored_keys(spark, tmp_path, monkeypatch):
    store = str(tmp_path)
    before = keys(changes.refresh_keys({"a": ids(spark, 1, 2), "b": ids(spark, 1)}, store))
    write = sinks._write_slot

    def stop_at_b(df, sink, name, *rest):
        if name == "b_keys":
            raise RuntimeError("stopped")
        write(df, sink, name, *rest)

    monkeypatch.setattr(sinks, "_write_slot", stop_at_b)
    with pytest.raises(RuntimeError, match="stopped"):
        changes.refresh_keys({"a": ids(spark, 3), "b": ids(spark, 3)}, store)
    assert keys(changes.read_keys(spark, store, ["a", "b"])) == before


def test_table_changes(spark):
    schema = "entity_id long, sku string, price decimal(12,2)"
    earlier = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, "b", None), (3, None, None), (4, "same", None)], schema)
    later = spark.createDataFrame([(1, "A ", None), (3, "c", Decimal(2)), (4, "same", None), (4, "same", None), (5, None, None)], schema)
    found = {tuple(r) for r in changes.table_changes(earlier, later, "entity_id").collect()}
    assert found == {
        (1, "changed", "sku", "a", "A "),
        (2, "removed", None, None, None),
        (3, "changed", "sku", None, "c"),
        (3, "changed", "price", None, "2.00"),
        (5, "added", None, None, None),
    }
    assert changes.table_changes(later, later, "entity_id").isEmpty()
