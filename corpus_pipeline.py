"""Prepare a text corpus for training: from raw documents to packed sequences.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which :func:`run` writes to the
cluster's shared folder before the next stage reads it. The first adds ``row``, a number of each row's own, since
several rows may share a ``doc_id`` or have none. The last drops it; all others return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import language_id, packing, personal_data, repeated_text, similar_documents
from orderlens.llm.bpe import tokenizer_json
from orderlens.llm.texts import numbered, read_table, written


def matched(docs: DataFrame, found: DataFrame, how: str = "inner", **values: F.Column) -> DataFrame:
    """Join ``found`` by ``row`` and replace some columns; ``found`` may have names that ``docs`` has, too."""
    joined = docs.alias("docs").join(found.alias("found"), F.col("docs.row") == F.col("found.row"), how)
    return joined.select(*[values.get(c, F.col(f"docs.`{c}`")).alias(c) for c in docs.columns])


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no language: those without text or letters. ``lang`` becomes the predicted one.

    If no document has a usable ``lang`` to learn from, it stays as it is.
    """
    docs = numbered(docs)
    model = language_id.train(docs, "row")
    if not model.families:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = written(language_id.identify(docs, model, "row"), "languages")
    return matched(docs, found.where(F.col("lang_pred") != language_id.UNKNOWN), lang=F.col("found.lang_pred"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word shingles."""
    groups = similar_documents.similar_documents(docs, key="row")
    return matched(docs, groups.where(F.col("row") == F.col("component_id")).select("row"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove passages that an earlier document holds, and documents of which nothing is left."""
    others = [c for c in docs.columns if c != "text"]
    found = repeated_text.remove_repeats(docs, "row", others=others)
    # A cut can fall inside a character; what is left of it goes, too.
    kept = F.col("kept").cast("string")
    valid = F.regexp_replace(F.call_function("make_valid_utf8", kept), "\ufffd", "")
    found = found.withColumn("text", F.when(F.size("removed") > 0, valid).otherwise(kept)).where(F.length(F.trim("text")) > 0)
    values = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*[values.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns])


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    redacted = personal_data.redact(personal_data.find_personal_data(rows, personal_data.train(docs, "row")))
    values = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return redacted.select(*[values.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096."""
    named = docs.select(F.struct("row", "doc_id").alias("document"), "text")
    pieces = written(packing.token_pieces(named, tokenizer_json(), key="document"), "token-pieces")
    return packing.pack(pieces.select("document.*", *pieces.columns[1:]), ["row", "piece"]).drop("row")


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``; returns the packed pieces."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
