"""Reports on customers over time: the account types they held, and who is likely to order again."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.operators.joins import lookup
from shopstar.session import checkpoint_root

#: Stands for the start of a link without a start time, which has always held.
ALWAYS = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


def _starts(links: DataFrame, side: str, name: str) -> DataFrame:
    """When each customer first stood on one side of a link."""
    return links.groupBy(F.col(side).alias("linked_id")).agg(F.min(F.coalesce("created_at", F.expr(ALWAYS))).alias(name))


def account_type_history(customers: DataFrame, links: DataFrame, orders: DataFrame) -> DataFrame:
    """Each customer's account types over time, with the orders placed while each held.

    A link holds from its ``created_at`` on and never ends, so a customer starts as Standalone, may
    become a Master and ends as a Subaccount, or skips some of these. An order's type follows from
    the customer's two starting times alone, without a join on time ranges.
    """
    known = customers.select(F.col("entity_id").alias("customer_id")).distinct()
    for side, name in (("customer_id", "sub_from"), ("parent_customer_id", "master_from")):
        known = lookup(known, _starts(links, side, name), "customer_id", "linked_id", [name], spread_nulls=False)

    always, sub, master = F.expr(ALWAYS), F.col("sub_from"), F.col("master_from")
    was_master = master.isNotNull() & (sub.isNull() | (master < sub))
    first_link = F.least(sub, master)
    standalone = first_link.isNull() | (first_link > always)

    def held(account_type: str, start: Column, end: Column) -> Column:
        never = F.lit(None).cast("timestamp_ntz")
        return F.struct(
            F.lit(account_type).alias("account_type"),
            F.when(start > always, start).otherwise(never).alias("valid_from"),
            F.coalesce(end, never).alias("valid_to"),
        )

    types = F.array(
        F.when(standalone, held("Standalone", always, first_link)),
        F.when(was_master, held("Master", master, sub)),
        F.when(sub.isNotNull(), held("Subaccount", sub, F.lit(None))),
    )
    periods = known.select("customer_id", F.explode(F.array_compact(types)).alias("held")).select("customer_id", "held.*")

    placed = orders.where("customer_id is not null").select("customer_id", F.col("created_at").alias("placed_at"), "subtotal").join(known, "customer_id")
    at_order = F.when(F.col("placed_at") >= sub, "Subaccount").when(F.col("placed_at") >= master, "Master").otherwise("Standalone")
    sums = placed.groupBy("customer_id", at_order.alias("account_type")).agg(F.count(F.lit(1)).alias("orders"), F.sum("subtotal").alias("subtotal"))
    return periods.join(sums, ["customer_id", "account_type"], "left").select(
        "customer_id",
        "account_type",
        "valid_from",
        "valid_to",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.round("subtotal", 2).cast("decimal(38,2)").alias("subtotal"),
    )


_FEATURES = ["frequency", "recency", "recent"]


def _habits(orders: DataFrame, until: Column, days: int) -> DataFrame:
    """What is known at ``until`` of each customer with an order by then, and whether one follows within ``days``."""
    placed = F.col("created_at")
    past, window = placed <= until, F.make_dt_interval(F.lit(days))
    counted = orders.groupBy("customer_id").agg(
        F.count_if(past).alias("past_orders"),
        F.count_if(past & (placed > until - window)).alias("recent_orders"),
        F.max(F.when(past, placed)).alias("last_order"),
        F.coalesce(F.max(~past & (placed <= until + window)), F.lit(False)).alias("reordered"),
    )
    weeks = F.floor(F.datediff(until, "last_order") / 7)
    return counted.where("past_orders > 0").select(
        "customer_id",
        "past_orders",
        "reordered",
        F.log1p(F.col("past_orders").cast("double")).alias("frequency"),
        F.log1p(weeks.cast("double")).alias("recency"),
        F.log1p(F.col("recent_orders").cast("double")).alias("recent"),
    )


def reorder_probability(orders: DataFrame, days: int = 90) -> DataFrame:
    """How likely each customer was to order again in the last ``days``, and whether they did.

    The estimate is made at the cutoff, ``days`` before the latest order. A logistic regression
    learns from the same customers one such period earlier, when the outcome up to the cutoff was
    already known. Equal habits are one weighted row, so training stays small however many
    customers there are. If that earlier period has only one outcome, or none, all customers get
    its smoothed share.
    """
    spark = orders.sparkSession
    checkpoint_root(spark)
    cutoff = F.lit(orders.agg(F.max("created_at")).first()[0]).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))
    buyers = orders.where("customer_id is not null").select("customer_id", "created_at")

    earlier = _habits(buyers, cutoff - F.make_dt_interval(F.lit(days)), days)
    habits = earlier.groupBy(*_FEATURES, F.col("reordered").cast("double").alias("label")).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    # In one order, so that a rerun adds up the same numbers in the same way.
    habits = habits.orderBy(*_FEATURES, "label").checkpoint()
    outcomes = {r["label"]: r["customers"] for r in habits.groupBy("label").agg(F.sum("weight").alias("customers")).collect()}

    now = _habits(buyers, cutoff, days)
    if len(outcomes) < 2:
        share = (outcomes.get(1.0, 0) + 1) / (sum(outcomes.values()) + 2)
        return now.select("customer_id", "past_orders", "reordered", F.lit(share).alias("probability"))
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(assembler.transform(habits))
    scored = model.transform(assembler.transform(now))
    return scored.select("customer_id", "past_orders", "reordered", vector_to_array("probability")[1].alias("probability"))
