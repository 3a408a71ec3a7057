"""The risk that a shipment arrives late, told on the day it leaves."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.exprs import date_lit, days_between

#: Shipments that took this many days or more to leave count as one kind.
MOST_DAYS_TO_SHIP = 15
FEATURES = ("days_to_ship", "weekday", "free_days", "category", "log_quantity", "log_price", "log_customer_days")


def shipments_to_judge(
    shipments: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame, dates: DataFrame, promised_days: int
) -> DataFrame:
    """Every shipment that left, with what was known that day, its ``due`` day and whether it missed it (``late``).

    A shipment is late unless it was delivered within ``promised_days`` of its order. Missing attributes count as a kind of
    their own or as 0; shipments without a known order date can't be late and are left out.
    """
    category = products.groupBy("product_id").agg(F.min("category").alias("category"))
    signup = customers.groupBy("customer_id").agg(F.min("signup_date").alias("signup_date"))
    # Days without work among the seven after each day of the calendar.
    free = dates.where("not working_day").select(F.explode(F.transform(F.sequence(F.lit(1), F.lit(7)), lambda n: F.date_sub("calendar_dt", n))).alias("shipment_date"))
    free = free.groupBy("shipment_date").agg(F.count("*").alias("free_days"))
    log = lambda c: F.log1p(F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)).cast("double"))
    left = shipments.where("shipment_date is not null").select("shipment_id", "order_id", "shipment_date", "delivery_date")
    rows = left.join(orders.where("order_date is not null").drop("ingested_at"), "order_id")
    rows = rows.join(category, "product_id", "left").join(signup, "customer_id", "left").join(F.broadcast(free), "shipment_date", "left")
    due = F.date_add("order_date", promised_days)
    return rows.select(
        "shipment_id", "order_id", "shipment_date", due.alias("due"),
        F.when(F.col("delivery_date") <= due, 0.0).otherwise(1.0).alias("late"),
        F.least(F.greatest(days_between("shipment_date", "order_date"), F.lit(0)), F.lit(MOST_DAYS_TO_SHIP)).cast("string").alias("days_to_ship"),
        F.weekday("shipment_date").cast("string").alias("weekday"),
        F.coalesce("free_days", F.lit(0)).cast("double").alias("free_days"),
        F.coalesce("category", F.lit("none")).alias("category"),
        log(F.abs("quantity")).alias("log_quantity"),
        log(F.col("unit_price")).alias("log_price"),
        log(days_between("shipment_date", "signup_date")).alias("log_customer_days"),
    )


def late_shipment_risk(judged: DataFrame, learn_until: dt.date, as_of: dt.date) -> DataFrame:
    """Give every row of :func:`shipments_to_judge` its ``risk`` of arriving late, from 0 to 1.

    Learns only from shipments that had left and whose due day had passed by ``learn_until``. Later ones (``held_out``) show how good the risk
    is; ``late`` is null where the due day had not passed by ``as_of``. The model is fitted on all rows where they lie. It
    reads them repeatedly, so give a written table. With nothing to learn from, ``risk`` is null.
    """
    known = judged.where((F.col("due") < date_lit(learn_until)) & (F.col("shipment_date") < date_lit(learn_until)))
    outcome = F.when(F.col("due") < date_lit(as_of), F.col("late") == 1)
    result = ["shipment_id", "order_id", "shipment_date", (F.col("shipment_date") >= date_lit(learn_until)).alias("held_out"), outcome.alias("late")]
    if known.isEmpty():
        return judged.select(*result, F.lit(None).cast("double").alias("risk"))
    # The label is given apart, so that judging a row never needs its outcome.
    features = RFormula(formula=f"late ~ {' + '.join(FEATURES)}", handleInvalid="keep", featuresCol="features", labelCol="label").fit(known)
    model = LogisticRegression(maxIter=50, regParam=0.001).fit(features.transform(known))
    return model.transform(features.transform(judged)).select(*result, vector_to_array("probability")[1].alias("risk"))
