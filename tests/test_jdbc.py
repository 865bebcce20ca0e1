"""Reading the shop from a database and publishing to one (rows made up for the tests)."""

import dataclasses
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopstar.plans import model, refresh
from shopstar.sources import database, readers
from tests.builders import shop, source
from tests.derby import new_database
from tests.test_refresh import small_source, write_source


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def filled(spark, tables, **settings):
    db = new_database(spark, **settings)
    for name, df in tables.items():
        df.write.jdbc(db.url, name, properties=db.options())
    return db


def test_database_refresh_equals_folder_refresh(spark):
    tables = small_source(spark)
    folder = tempfile.mkdtemp(prefix="shopstar-jdbc-")
    write_source(spark, f"{folder}/source", tables)
    refresh.refresh_raw(spark, f"{folder}/source", f"{folder}/raw_files", on_violation="report")
    db = filled(spark, tables, ranges=3, fetch_rows=2)
    report = refresh.refresh_from_database(spark, db, f"{folder}/raw_db", on_violation="report")
    found = {r["table_name"]: tuple(r)[1:] for r in report.collect()}
    assert found["sales_order"] == (4, 1, 4)
    assert found["sales_order_address"] == (8, 11, 42)
    assert found["catalog_product_super_link"] == (0, None, None)
    assert len(found) == 12
    from_files, from_db = (refresh.read_raw(spark, f"{folder}/{raw}") for raw in ("raw_files", "raw_db"))
    assert {n: rows_of(df) for n, df in from_db.items()} == {n: rows_of(df) for n, df in from_files.items()}

    for broken in (dataclasses.replace(db, password="not-the-made-up-secret"), dataclasses.replace(db, url=db.url + "-gone")):
        with pytest.raises(database.DatabaseError) as failure:
            refresh.refresh_from_database(spark, broken, f"{folder}/raw_db", on_violation="report")
        assert "secret" not in str(failure.value) + repr(broken)
    assert refresh.read_raw(spark, f"{folder}/raw_db")["sales_order"].count() == 4


def test_uneven_ids_give_even_ranges(spark):
    # A few early ids, a dense block, one far away, and a key that repeats.
    ids = [*range(1, 21), *range(1_000_000, 1_001_000), 9_000_000_000, *[2_000_000] * 50]
    items = source(spark, "sales_order_item", [{"item_id": i, "order_id": 1} for i in ids])
    db = filled(spark, {"sales_order_item": items}, ranges=8)
    df = readers.read_source(spark, db, "sales_order_item")
    sizes = [r["n"] for r in df.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    assert sum(sizes) == len(ids)
    assert max(sizes) <= len(ids) / 8 + 1 and len(sizes) >= 8
    assert rows_of(df.select("item_id")) == Counter((i,) for i in ids)


def test_publishing_again_replaces_all_tables_and_leaves_no_others(spark):
    db = new_database(spark)
    stars = model.build_star(model.build_staging(spark, shop(spark)))
    expected = {
        (name, column, place, df.count(), df.where(F.col(column).isNotNull()).count())
        for name, df in stars.items()
        for place, column in enumerate(df.columns, 1)
    }
    for _ in range(2):
        assert {tuple(r) for r in refresh.publish_to_database(stars, db).collect()} == expected
        assert database.table_names(spark, db) == set(model.STAR_TABLES)
    broken = stars | {"bridge_product_category": stars["bridge_product_category"].withColumn("position", F.raise_error(F.lit("stopped")).cast("int"))}
    with pytest.raises(database.DatabaseError, match="stopped"):
        refresh.publish_to_database(broken | {"dim_customers": stars["dim_customers"].limit(0)}, db)
    assert {tuple(r) for r in database.filled_columns(spark, db, model.STAR_TABLES).collect()} == expected
    refresh.publish_to_database(stars, db)
    assert database.table_names(spark, db) == set(model.STAR_TABLES)
