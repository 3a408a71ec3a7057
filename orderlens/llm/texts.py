"""Helpers that the text operators share: table reads and Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import new_work_dir

#: Text bytes that a task holds as Python objects at a time; one longer text is held alone.
SLICE_BYTES = 4 << 20


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back, so that it is computed once."""
    path = f"{new_work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shares_keys(df: DataFrame, key: str) -> bool:
    """Whether several rows have the same whole-number ``key``; null is a key like any other."""
    keys = df.select(F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("key"))
    return not keys.groupBy("key").count().where("count > 1").isEmpty()


def numbered(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``row``, a number that no two rows share and that grows with the whole-number ``key``, nulls first.

    Rows that share a key are ordered by a hash of their text. The table is written, so that its numbers stay
    the same however often it is read.
    """
    order = [F.col(key).cast("long"), F.xxhash64(text)]
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return written(ordered.withColumn("row", F.monotonically_increasing_id()), "numbered-rows")


def slices(batches: Iterable[pa.RecordBatch], column: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the values of one text or binary column stay under ``most`` bytes."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + (size or 0) > most:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size or 0
        if start < len(sizes):
            yield batch.slice(start)


def map_texts(
    df: DataFrame,
    key: str,
    text: str,
    schema: str,
    rows: Callable[[list, list[str]], Iterable[list]],
    most: int = SLICE_BYTES,
) -> DataFrame:
    """Rows made from ``(keys, texts)`` of slices of ``most`` text bytes; a null text is passed as ``""``.

    ``rows`` gets two lists and returns the output columns, in the order of ``schema``.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1, most):
            columns = rows(part.column(0).to_pylist(), [x or "" for x in part.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow
            )

    return df.select(df[key], df[text]).mapInArrow(run, schema)
