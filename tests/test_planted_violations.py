"""Each constraint check finds a violation planted in made-up rows."""

from decimal import Decimal
from shopstar.operators import quality
from shopstar.operators.joins import crowded_ids


def test_key_checks_keep_no_counter_for_every_key(spark):
    ids = spark.range(-500, 5_000).union(spark.createDataFrame([(70,), (4_999,), (-1,), (None,), (None,)], "id long"))
    sets = crowded_ids(ids, "id")
    assert sets.count() == 3  # groups of neighbouring ids in which one repeats
    found = {r["key_value"]: r["rows"] for r in quality.duplicate_keys(ids, "id").collect()}
    assert found == {70: 2, 4_999: 2, -1: 2, None: 2}
    missing = quality.orphans(ids, "id", spark.range(-400, 5_000), "id")
    assert sorted(r["value"] for r in missing.collect()) == list(range(-500, -400))
