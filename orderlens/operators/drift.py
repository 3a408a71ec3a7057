"""Does what a feed brings today look like what it brought before? Compares days by small kept summaries of their values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.exprs import utc_date

BASELINE_DAYS = 28
#: Size of a quantile sketch: ranks are off by about 0.4 percent of the values, and exact for fewer values than this.
SKETCH_SIZE = 800
#: Distributions are compared at this many evenly spaced ranks of each.
RANKS = 250
COLUMN = ("table_name", "column_name")


def summarize_days(rows: DataFrame, table: str, columns: tuple[str, ...]) -> DataFrame:
    """One row per column and landing day: its rows, its nulls and a quantile sketch of its values.

    Sketches are built where the rows lie and merged, so a day of any size leaves one small row.
    """
    measured = [
        x for c in columns for x in (F.count(c).alias(f"values_{c}"), F.kll_sketch_agg_bigint(F.col(c).cast("bigint"), F.lit(SKETCH_SIZE)).alias(f"sketch_{c}"))
    ]
    days = rows.groupBy(utc_date("ingested_at").alias("landing_day")).agg(F.count("*").alias("rows"), *measured)
    per_column = [
        days.select(
            F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "landing_day", "rows",
            (F.col("rows") - F.col(f"values_{c}")).alias("null_rows"), F.col(f"sketch_{c}").alias("sketch"),
        )
        for c in columns
    ]
    return reduce(DataFrame.unionByName, per_column)


def greatest_gap(sketch: str, other: str) -> Column:
    """The greatest difference between two sketches' shares of values up to any point, to within one step of ``RANKS``."""
    ranks = F.array(*[F.lit((i + 0.5) / RANKS) for i in range(RANKS)])

    def steps(sketch: str, up: int) -> Column:
        return F.transform(F.kll_sketch_get_quantile_bigint(sketch, ranks), lambda v: F.struct(v.alias("value"), F.lit(up).alias("step")))

    # Walk both in order of value; the lead of one over the other counts once all equal values are passed.
    start = F.struct(F.lit(0).alias("lead"), F.lit(0).alias("most"), F.lit(None).cast("bigint").alias("value"))
    walk = lambda at, step: F.struct(
        (at["lead"] + step["step"]).alias("lead"),
        F.when(at["value"] == step["value"], at["most"]).otherwise(F.greatest(at["most"], F.abs(at["lead"]))).alias("most"),
        step["value"].alias("value"),
    )
    return F.aggregate(F.sort_array(F.concat(steps(sketch, 1), steps(other, -1))), start, walk, lambda at: at["most"] / RANKS)


def compare_days(summaries: DataFrame) -> DataFrame:
    """Compare each day's values with all values of the 28 days before it, from :func:`summarize_days` alone.

    ``drift`` is the greatest difference between the shares of values up to any point (0: alike, 1: nothing in common). It is
    null if the day or the days before have no values. A column has one short row per day, whatever the feed's size.
    """
    before = Window.partitionBy(*COLUMN).orderBy(F.unix_date("landing_day")).rangeBetween(-BASELINE_DAYS, -1)
    days = summaries.withColumn("baseline", F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).over(before))
    values = F.col("rows") - F.col("null_rows")
    days = days.withColumn("baseline_rows", F.coalesce(F.sum(values).over(before), F.lit(0)))
    both = (values > 0) & (F.col("baseline_rows") > 0)
    return days.select(
        *COLUMN, "landing_day", "rows", "null_rows", "baseline_rows",
        F.when(values > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.5))).cast("int").alias("median"),
        F.when(both, greatest_gap("sketch", "baseline")).alias("drift"),
    )
