"""Finding and redacting personal data with DataFrame functions only.

Emails, IP addresses, card numbers and phone numbers of a strict form are always found. Other
generators propose many more spans, also overlapping ones: digit groups that the strict forms
reject and long keys. Boosted trees score these from their format and context, and a threshold
per generator, set on documents that the trees have not seen, selects the spans to redact.

The trees learn from the corpus itself: a proposal that overlaps a strict span, follows a word like
``password`` or has a known key prefix counts as personal. They never see the cue word, only
the format and the neighbouring characters, and so also recognise keys without a cue.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.texts import read_table

#: Strict forms. Matches are leftmost and do not overlap. Lookbehinds and possessive quantifiers
#: only spare the matcher starts and retreats that cannot succeed.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Proposals. They may overlap the strict spans and each other.
PROPOSAL_PATTERNS = {
    "number": r"(?<![0-9A-Za-z.])(?:\+[0-9]{1,3}[\x20.-]?)?\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9A-Za-z])",
    "account": r"(?<![0-9A-Za-z.])[0-9]{12,19}+(?![0-9A-Za-z])",
    "key": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+",
}
KINDS = [*BASE_PATTERNS, *PROPOSAL_PATTERNS]

CUE = r"(?i)(?:passw(?:or)?d|pwd|token|secret|api.?key|iban|tel|phone|mobile)[\x20:='\x22]*$"
KEY_PREFIX = r"^(?:AKIA|ASIA|ghp_|sk-|xox)"

#: Trees, how far each goes, and the precision that thresholds aim at.
TREES = 24
LEARNING_RATE = 0.4
PRECISION = 0.9

SPANS = "array<struct<start:int,kind:int,end:int,value:string,before:string,after:string>>"


def pattern_spans(text: Column, pattern: str, kind: str) -> Column:
    """All matches of ``pattern`` with their code-point offsets and neighbouring characters.

    The text splits into gaps and matches, whose lengths add up to the offsets.
    """
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(
        F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), F.slice(gaps, 2, F.size(found)).alias("next")),
        found,
        lambda x, value: F.struct(x["gap"].alias("gap"), x["next"].alias("next"), value.alias("value")),
    )

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + F.length(step["gap"])
        end = start + F.length(step["value"])
        span = F.struct(
            start.alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            end.alias("end"),
            step["value"].alias("value"),
            F.right(step["gap"], F.lit(16)).alias("before"),
            F.left(step["next"], F.lit(1)).alias("after"),
        )
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(steps, start, add, lambda state: state["spans"])


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_valid(kind: str, value: Column) -> Column:
    """The check that a strict match must pass."""
    if kind == "ip":
        number = lambda part: F.ltrim(part, F.lit("0"))
        return F.forall(
            F.split(value, r"\."),
            lambda part: (F.length(number(part)) < 3) | ((F.length(number(part)) == 3) & (number(part) <= "255")),
        )
    if kind == "card":
        return F.length(digits(value)).between(14, 19) & F.call_function("luhn_check", digits(value))
    if kind == "phone":
        return F.length(digits(value)).between(10, 15)
    return F.lit(True)


def valid_span(kind: str) -> Callable[[Column], Column]:
    return lambda span: is_valid(kind, span["value"])


def of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == KINDS.index(kind)


def with_spans(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base`` (valid strict spans) and ``proposed`` (all other proposals); null text has none."""
    whole = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast(SPANS)
    may_have = {"email": whole.contains("@"), "phone": whole.contains("+")}
    has_digit = whole.rlike("[0-9]")

    def spans(kind: str, pattern: str) -> Column:
        return F.when(may_have.get(kind, has_digit), pattern_spans(whole, pattern, kind)).otherwise(none)

    for kind, pattern in [*BASE_PATTERNS.items(), *PROPOSAL_PATTERNS.items()]:
        df = df.withColumn(f"_{kind}", spans(kind, pattern))
    base = [F.filter(f"_{kind}", valid_span(kind)) for kind in BASE_PATTERNS]
    df = df.withColumn("base", F.array_sort(F.concat(*base)))
    proposed = F.concat(*[F.col(f"_{k}") for k in PROPOSAL_PATTERNS])
    same = lambda p: F.exists("base", lambda b: (b["start"] == p["start"]) & (b["end"] == p["end"]))
    return df.withColumn("proposed", F.filter(proposed, lambda p: ~same(p))).drop(*[f"_{k}" for k in KINDS])


def features(span: Column) -> dict[str, Column]:
    """Small whole numbers that describe a proposal's format and its neighbouring characters."""
    value, size = span["value"], F.length(span["value"])
    share = F.length(digits(value)) / size
    bins = lambda x, *limits: sum((x > limit).cast("int") for limit in limits)
    return {
        "kind": span["kind"],
        "length": bins(size, 11, 15, 19, 25, 39, 41),
        "digit_share": bins(share, 0.05, 0.2, 0.4, 0.7, 0.99),
        "upper": value.rlike("[A-Z]").cast("int"),
        "lower": value.rlike("[a-z]").cast("int"),
        "beyond_hex": value.rlike("[g-zG-Z/+_]").cast("int"),
        "separators": bins(F.length(F.regexp_replace(value, r"[^\x20().-]", "")), 0, 2, 4),
        "plus": value.startswith("+").cast("int"),
        "after": span["after"].rlike(r"^[\x20.,;\n]?$").cast("int"),
        "before": F.when(span["before"].rlike(r"(?:^|[\x20\n])$"), 0).otherwise(1),
    }


@dataclass
class SpanModel:
    """Depth-two trees over :func:`features`, and the least score by kind of proposal.

    A tree is ``(feature, limit, [(feature, limit, low, high), ...])``: the inner pairs are for values
    up to the outer limit and above it.
    """

    bias: float = 0.0
    trees: list[tuple] = field(default_factory=list)
    thresholds: dict[int, float] = field(default_factory=dict)

    def score(self, row: dict) -> float:
        total = self.bias
        for name, limit, sides in self.trees:
            inner, at, low, high = sides[row[name] > limit]
            total += high if row[inner] > at else low
        return total

    def accepts(self, span: Column) -> Column:
        """The same decision as a column."""
        values = features(span)
        total = F.lit(self.bias)
        for name, limit, sides in self.trees:
            below, above = (F.when(values[f] > at, high).otherwise(low) for f, at, low, high in sides)
            total += F.when(values[name] > limit, above).otherwise(below)
        least = F.lit(math.inf)
        for kind, threshold in self.thresholds.items():
            least = F.when(span["kind"] == kind, threshold).otherwise(least)
        return total >= least


def best_split(rows: list[dict], names: list[str]) -> tuple | None:
    """The split of the largest gain for logistic loss; rows carry gradient ``g`` and curvature ``h``."""
    total_g, total_h = sum(r["g"] for r in rows), sum(r["h"] for r in rows)
    best = None
    for name in names:
        for limit in sorted({r[name] for r in rows})[:-1]:
            g = sum(r["g"] for r in rows if r[name] <= limit)
            h = sum(r["h"] for r in rows if r[name] <= limit)
            gain = g * g / (h + 1) + (total_g - g) ** 2 / (total_h - h + 1)
            if best is None or gain > best[0]:
                best = (gain, name, limit, g / (h + 1), (total_g - g) / (total_h - h + 1))
    if best is None:  # all rows are alike
        same = total_g / (total_h + 1)
        best = (0.0, names[0], 0, same, same)
    return best


def boost(rows: list[dict], names: list[str]) -> SpanModel:
    """Gradient boosting on counted feature rows (``n`` of them, ``positive`` personal)."""
    n, positive = sum(r["n"] for r in rows), sum(r["positive"] for r in rows)
    if not positive:
        return SpanModel()
    model = SpanModel(bias=math.log((positive + 1) / (n - positive + 1)))
    for _ in range(TREES):
        for r in rows:
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, model.score(r)))))
            r["g"], r["h"] = r["positive"] - r["n"] * p, r["n"] * p * (1 - p)
        _, name, limit, _, _ = best_split(rows, names)
        sides = []
        for above in (False, True):
            part = [r for r in rows if (r[name] > limit) == above]
            _, inner, at, low, high = best_split(part, names)
            sides.append((inner, at, LEARNING_RATE * low, LEARNING_RATE * high))
        model.trees.append((name, limit, sides))
    return model


def calibrate(model: SpanModel, rows: list[dict]) -> None:
    """Give each kind the least score from which on ``PRECISION`` of the counted proposals are personal."""
    for kind in {r["kind"] for r in rows}:
        n = positive = 0
        for score, r in sorted(((model.score(r), i) for i, r in enumerate(rows) if r["kind"] == kind), reverse=True):
            n, positive = n + rows[r]["n"], positive + rows[r]["positive"]
            if positive and positive >= PRECISION * n:
                model.thresholds[kind] = score - 1e-9


def train(df: DataFrame, key: str = "doc_id", text: str = "text") -> SpanModel:
    """Fit trees to the proposals in one half of the documents, and thresholds to those in the other.

    All documents count, since keys may be rare. Of a kind that is never personal in one half, both halves serve there.
    Features have few values, so the counts per combination that reach the driver are few, too.
    """
    spans = with_spans(df.select(key, text).where(F.col(text).rlike("[0-9]")), text)
    cued = lambda p: p["before"].rlike(CUE) | p["value"].rlike(KEY_PREFIX) | p["value"].rlike(CUE[:-1])
    overlaps = lambda p: F.exists("base", lambda b: (b["start"] < p["end"]) & (p["start"] < b["end"]))
    labelled = spans.select(
        (F.crc32(F.col(key).cast("string").cast("binary")) % 2 == 0).alias("held"),
        F.explode(
            F.transform("proposed", lambda p: F.struct(p.alias("span"), (cued(p) | overlaps(p)).alias("personal")))
        ).alias("x"),
    )
    values = features(F.col("x.span"))
    counted = (
        labelled.select("held", F.col("x.personal").alias("personal"), *[c.alias(n) for n, c in values.items()])
        .groupBy("held", *values)
        .agg(F.count("*").alias("n"), F.count_if("personal").alias("positive"))
    )
    rows = [r.asDict() for r in counted.collect()]

    def half(held: bool) -> list[dict]:
        proven = {r["kind"] for r in rows if bool(r["held"]) == held and r["positive"]}
        return [r for r in rows if bool(r["held"]) == held or r["kind"] not in proven]

    model = boost(half(False), list(values))
    calibrate(model, half(True))
    return model


def find_personal_data(df: DataFrame, model: SpanModel | None = None, text: str = "text") -> DataFrame:
    """Add ``base`` and ``found`` (all spans, sorted) to every row; without a model both are equal.

    Columns of ``df`` stay, but for those named like the new ones. A null or empty text has no spans.
    """
    kept = [c for c in df.columns if c not in ("base", "found")]
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(text).alias("text"))
    added = F.filter("proposed", model.accepts) if model and model.trees else F.array().cast(SPANS)
    return with_spans(rows).select(
        *[F.col(f"row.`{c}`").alias(c) for c in kept], "base", F.array_sort(F.concat("base", added)).alias("found")
    )


def redact(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace the ``found`` spans in ``text`` by their kind, such as ``[email]``; overlapping ones by one."""
    whole = F.col(text)

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(whole, state["at"] + 1, span["start"] - state["at"])
        name = F.concat(F.lit("["), F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1), F.lit("]"))
        inside = span["start"] < state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(inside, state["parts"]).otherwise(F.array_append(state["parts"], F.concat(gap, name))).alias("parts"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(whole, s["at"] + 1, F.length(whole)))
    return df.withColumn(text, F.when(F.size("found") > 0, F.aggregate("found", start, add, rest)).otherwise(whole))


def span_list(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    line = lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, line), ",")


def run_find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """The personal data in every document: counts of strict spans, their digest, and all spans."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_personal_data(documents, train(documents))
    counts = [
        F.size(F.filter("base", of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in BASE_PATTERNS
    ]
    return found.select(
        "doc_id", *counts, F.sha2(span_list("base"), 256).alias("base_sha256"), span_list("found").alias("spans")
    )
