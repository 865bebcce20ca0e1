"""Databases in this process's memory (no server), behind a made-up user and password."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from shopstar.sources.database import Database


def new_database(spark: SparkSession, **settings) -> Database:
    """An empty database that only this process sees and that asks for a password."""
    url = f"jdbc:derby:memory:shop-{uuid.uuid4().hex}"
    manager, user, password = spark.sparkContext._jvm.java.sql.DriverManager, "shop", "made-up-secret"
    connection = manager.getConnection(f"{url};create=true", user, password)
    connection.createStatement().execute(f"CALL SYSCS_UTIL.SYSCS_CREATE_USER('{user}', '{password}')")
    connection.close()
    try:  # passwords count from the next start on
        manager.getConnection(f"{url};shutdown=true", user, password)
    except Exception as error:
        assert "shutdown" in str(error)
    return Database(url, user, password, **settings)
