"""Quality rules judged per document and per host.

Rules fail some good documents and pass some bad ones, but a host that mostly serves junk
fails them often. Failures are counted per host, the failure rates of small hosts are drawn towards
the usual rate by a beta prior fitted to all hosts, and each host's verdict goes back to its
documents.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.texts import map_texts, read_table, written

WHITE_SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_SYMBOL_PERCENT = 10
MAX_DUPLICATE_LINES_PERCENT = 30

#: A host is refused when more than this share of its documents is expected to fail.
MAX_HOST_FAILURE = 0.5


def text_measures(text: str) -> tuple[int, int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, lines, and words in repeated 3-word windows."""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = 0
    if windows and len(windows) < len(words) - 2:
        reach = 0  # words before this position are counted
        for i, window in enumerate(zip(words, words[1:], words[2:])):
            if windows[window] > 1:
                repeated += i + 3 - max(i, reach)
                reach = i + 3
    characters = len(text) - sum(map(text.count, WHITE_SPACE))
    return len(words), characters, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), len(lines), repeated


def measure_texts(df: DataFrame, host: str = "source", key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``host`` and the measures of each whole text; a null text measures like an empty one."""

    def rows(keys: list[dict], texts: list[str]) -> list[list]:
        found = [text_measures(t) for t in texts]
        return [[k["key"] for k in keys], [k["host"] for k in keys], *map(list, zip(*found, strict=True))]

    both = df.select(F.struct(F.col(key).alias("key"), F.col(host).cast("string").alias("host")).alias("id"), text)
    kind = df.schema[key].dataType.simpleString()
    measures = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_lines long, n_repeat_words long"
    return map_texts(both, "id", text, f"`{key}` {kind}, host string, {measures}", rows)


def judge_documents(measures: DataFrame) -> DataFrame:
    """Add ``base_failed`` (too short or repetitive) and ``rules_failed`` (any rule) to the measures."""
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    others = (100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("word_chars")) | (
        100 * F.col("n_dup_lines") > MAX_DUPLICATE_LINES_PERCENT * F.col("n_lines")
    )
    return measures.withColumn("base_failed", base).withColumn("rules_failed", F.col("base_failed") | others)


def judge_hosts(judged: DataFrame) -> DataFrame:
    """``host``, ``failure_rate`` (shrunk) and ``refused`` of every host; null is no host.

    The beta prior has the mean and the variance of the hosts' own rates; if these hardly vary, the
    prior weighs as much as all documents of an average host.
    """
    hosts = judged.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n"), F.count_if("rules_failed").alias("failed")
    )
    prior = hosts.agg(
        (F.sum("failed") / F.sum("n")).alias("mean"),
        F.coalesce(F.var_samp(F.col("failed") / F.col("n")), F.lit(0.0)).alias("spread"),
        F.avg("n").alias("usual"),
    ).select(
        "mean",
        F.when(
            F.col("spread") > 0,
            F.greatest(F.lit(1.0), F.least("usual", F.col("mean") * (1 - F.col("mean")) / F.col("spread") - 1)),
        )
        .otherwise(F.col("usual"))
        .alias("weight"),
    )
    rate = (F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
    # The prior is one row, so this join adds two columns to each host.
    return hosts.join(F.broadcast(prior)).select(
        "host", rate.alias("failure_rate"), (rate > MAX_HOST_FAILURE).alias("refused")
    )


def keep_by_host(df: DataFrame, host: str = "source", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's measures, its host's failure rate, and whether it is ``kept``.

    A document is kept if it passes the base rules and its host is not refused. Documents without
    a host are judged alone. Repeated rows are judged each; an empty table gives no rows.
    """
    judged = written(judge_documents(measure_texts(df, host, key, text)), "text-measures")
    hosts = written(judge_hosts(judged), "host-verdicts")
    return judged.join(hosts, "host", "left").withColumn(
        "kept", ~F.col("base_failed") & ~F.coalesce("refused", F.lit(False))
    )


def run_judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return keep_by_host(read_table(spark, root, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host",
        "failure_rate",
    )
