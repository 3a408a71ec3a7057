"""Personal data that few documents hold. All texts and keys are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens.llm import personal_data


def test_rare_keys_are_found_in_a_large_table(spark):
    key = F.concat(F.lit("token="), F.left(F.sha2(F.col("doc_id").cast("string"), 256), F.lit(32)))
    text = F.when(F.col("doc_id") % 20_000 == 7, key).otherwise(F.concat(F.lit("order "), "doc_id"))
    docs = spark.range(200_000).withColumnRenamed("id", "doc_id").withColumn("text", text)
    found = personal_data.find_personal_data(docs, personal_data.train(docs)).where(F.size("found") > 0)
    assert sorted(r.doc_id for r in found.select("doc_id").collect()) == list(range(7, 200_000, 20_000))
