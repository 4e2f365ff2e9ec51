"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule, so that a policy (a named, versioned set of rules)
is a mask over those bits: changing the policy, or asking what a rule costs,
never reads a text again.

Everything is a column expression over the words of one row: nothing is exploded
or shuffled, whatever the length of a text. A null text has no words. Repeated
rows each get their own result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

# Rules by bit. A rule sees the measurements and is true where a document fails.
RULES = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_phrases": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "many_symbols": lambda m: 10 * m["n_symbols"] > 3 * m["n_words"],
    "duplicate_lines": lambda m: 100 * m["n_dup_lines"] > 60 * m["n_lines"],
    "odd_word_length": lambda m: ~m["word_chars"].between(2 * m["n_words"], 20 * m["n_words"]),
    "loud_marks": lambda m: 10 * m["n_exclaimed"] > 3 * m["n_words"],
}
BITS = {name: 1 << place for place, name in enumerate(RULES)}

# Policies by version. "base" holds the two rules that every later version keeps.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "many_symbols", "duplicate_lines"),
    "v2": tuple(RULES),
}


def mask(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    return sum(BITS[rule] for rule in POLICIES[policy])


def _repeat_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more.

    Windows are compared by a 64-bit hash of their words. Most texts repeat none,
    which the number of distinct hashes tells; only the others sort their windows
    to find where the repeated ones start.
    """
    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2]))

    def covered(hashes: Column) -> Column:
        placed = F.array(F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
        starts = F.transform(placed, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"])),
            lambda x: x["i"])))[0]
        none = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words"))
        return F.aggregate(starts, none, lambda seen, i: F.struct(
            i.alias("last"), (seen["words"] + F.least(F.lit(3), i - seen["last"])).alias("words")))["words"]

    # Arrays of one element bind a value to a name, so that it is computed once.
    hashed = F.transform(F.array(words), windows)
    counted = F.transform(hashed, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > 3, counted[0]).otherwise(0)


def _measured(text: Column, words: Column) -> Column:
    """The measurements of one text as a struct of longs."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    measures = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", "")),
        "n_exclaimed": F.length(text) - F.length(F.replace(text, F.lit("!"))),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeat_words(words),
    }
    return F.struct(*[value.cast("long").alias(name) for name, value in measures.items()])


def with_ledger(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a struct column ``name``: ``measures`` and the ``failed`` bits of all rules."""
    text = F.coalesce(F.col("text"), F.lit(""))
    # Each step is a column of its own, so that words and measurements are computed once per row.
    split = docs.withColumn(name, F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    measured = split.withColumn(name, _measured(text, F.col(name)))
    bits = [F.when(rule(F.col(name)), BITS[rule_name]).otherwise(0).cast("long") for rule_name, rule in RULES.items()]
    failed = reduce(lambda a, b: a.bitwiseOR(b), bits)
    return measured.withColumn(name, F.struct(F.col(name).alias("measures"), failed.alias("failed")))


def passes(failed: Column, policy: str) -> Column:
    """Whether a document with these failure bits passes a policy."""
    return failed.bitwiseAND(F.lit(mask(policy))) == 0


def ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and the ``failed`` bits of every row of ``docs``."""
    return with_ledger(docs.select("doc_id", "text"), "ledger").select("doc_id", "ledger.measures.*", "ledger.failed")


def keep_passing(docs: DataFrame, policy: str) -> DataFrame:
    """The rows of ``docs`` that pass a policy, with the columns of ``docs``."""
    name = "ledger"
    while name in docs.columns:
        name += "_"
    return with_ledger(docs, name).where(passes(F.col(name)["failed"], policy)).drop(name)


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents failing it, and those that only it rejects.

    ``n_only`` is how many documents the policy would win back without the rule.
    One pass over the ledger's bits; an empty ledger gives zeros.
    """
    within = F.col("failed").bitwiseAND(F.lit(mask(policy)))
    counts = [F.struct(F.lit(rule).alias("rule"),
                       F.count_if(within.bitwiseAND(F.lit(BITS[rule])) != 0).alias("n_failed"),
                       F.count_if(within == BITS[rule]).alias("n_only")) for rule in POLICIES[policy]]
    return entries.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def quality_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its measurements, whether the base rules reject it, and the current policy's verdict."""
    entries = ledger(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          (~passes(F.col("failed"), "base")).alias("base_failed"),
                          passes(F.col("failed"), "v2").alias("kept"), "failed")
