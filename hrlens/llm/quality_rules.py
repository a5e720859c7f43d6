"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document and leaves one bit, next to the
measurements it was taken from. A policy is a named version with the rules that it
enforces, so another policy, or the effect of leaving a rule out, needs only
bitwise operations on the ledger and never another look at the texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 8

#: Rule names with the condition under which a document fails; the place in the list is the bit.
RULES: tuple[tuple[str, str], ...] = (
    ("few_words", "n_words < 20"),
    ("repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("many_symbols", "10 * n_symbols > 3 * n_words"),
    ("short_words", "word_chars < 2 * n_words"),
    ("long_words", "word_chars > 25 * n_words"),
    ("shouting", "2 * n_upper > word_chars"),
    ("exclamations", "4 * n_exclaimed > n_words"),
    ("stuttered_words", "10 * n_stuttered > 3 * n_words"),
)

#: Policy versions and the rules that each enforces.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "repeated_lines", "many_symbols", "short_words", "long_words"),
    "v2": tuple(name for name, _ in RULES),
}


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    names = [name for name, _ in RULES]
    return sum(1 << names.index(name) for name in POLICIES[policy])


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words in 8-word windows that occur at least twice in the text, the first time included."""
    count = F.size(words) - (WINDOW - 1)
    window = lambda i: F.xxhash64(*[F.get(words, i + step) for step in range(WINDOW)])
    places = F.when(count > 1, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _bind(ordered, lambda o: _bind(F.array_sort(_twins(o)), _reach))

    return _bind(
        F.transform(places, window),
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)),
    )


def _twins(ordered: Column) -> Column:
    """Places of the windows whose hash equals that of a neighbour in hash order."""
    same = lambda x, i: (F.get(ordered, i - 1)["h"] == x["h"]) | (F.get(ordered, i + 1)["h"] == x["h"])
    return F.transform(F.filter(ordered, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["i"])


def _reach(places: Column) -> Column:
    """Words covered by windows that start at the sorted ``places``."""
    step = lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW)))
    return F.aggregate(F.transform(places, step), F.lit(0), lambda total, n: total + n)


def measure(text: Column) -> Column:
    """A struct of the measurements that the rules read; NULL reads as empty text."""

    def of_words(words: Column) -> Column:
        return _bind(
            F.array_join(words, ""),
            lambda joined: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(joined).cast("long").alias("word_chars"),
                F.regexp_count(joined, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                F.regexp_count(joined, F.lit(r"[A-Z]")).cast("long").alias("n_upper"),
                F.regexp_count(joined, F.lit("!+")).cast("long").alias("n_exclaimed"),
                F.size(F.filter(words, lambda w, i: F.coalesce(w == F.get(words, i - 1), F.lit(False)))).cast("long").alias("n_stuttered"),
                _repeated_words(words).cast("long").alias("n_repeat_words"),
            ),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        )

    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(_bind(words, of_words).alias("words"), _bind(lines, of_lines).alias("lines"))


def rule_ledger(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with a ``ledger`` column: the measurements and ``failures``, one bit per rule of ``RULES``.

    Works on each row by itself: repeated rows get equal ledgers, NULL and empty texts fail ``few_words``.
    A column named ``ledger`` is replaced.
    """
    found = documents.withColumn("ledger", measure(F.col(text_column)))
    found = found.withColumn("ledger", F.expr("struct(ledger.words.*, ledger.lines.*)"))
    bits = [
        F.when(F.expr(_on_ledger(condition)), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
        for bit, (_, condition) in enumerate(RULES)
    ]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return found.withColumn("ledger", F.col("ledger").withField("failures", failures))


def _on_ledger(condition: str) -> str:
    return re.sub(r"[a-z]\w*", r"ledger.\g<0>", condition)


def passes(policy: str, failures: Column | None = None) -> Column:
    """Whether a document breaks no rule of ``policy``."""
    failures = F.col("ledger.failures") if failures is None else failures
    return failures.bitwiseAND(F.lit(mask(policy))) == 0


def ablations(ledger: DataFrame) -> DataFrame:
    """Per policy and rule: documents that fail the rule, and those that the policy would keep without it.

    The ledger is first reduced to its distinct bit patterns, of which there are at most 2 ** rules.
    """
    patterns = ledger.groupBy(F.col("ledger.failures").alias("failures")).agg(F.count("*").alias("documents"))
    choices = [
        F.struct(F.lit(policy).alias("policy"), F.lit(name).alias("rule"), F.lit(1 << bit).alias("bit"), F.lit(mask(policy)).alias("mask"))
        for policy, rules in POLICIES.items()
        for bit, (name, _) in enumerate(RULES)
        if name in rules
    ]
    rows = patterns.withColumn("of", F.explode(F.array(*choices))).select("failures", "documents", "of.*")
    hit = F.expr("failures & bit") != 0
    only = F.expr("failures & mask") == F.col("bit")
    return rows.groupBy("policy", "rule").agg(
        F.sum(F.when(hit, F.col("documents")).otherwise(0)).alias("failed"),
        F.sum(F.when(only, F.col("documents")).otherwise(0)).alias("failed_only_this"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and verdict of every document of the documents table."""
    ledger = rule_ledger(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return ledger.select(
        "doc_id",
        *[f"ledger.{name}" for name in fields],
        (~passes("base")).alias("base_failed"),
        passes("v2").alias("kept"),
        "ledger.failures",
    )
