"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements and one integer whose
bit i says that rule i failed; a policy is a named set of rules that reject. Applying another policy,
or asking what a rule contributes, then reads only the integers, never the texts.

NULL and empty texts have zero counts and fail the word-count rule. Rows are judged one by one, so
repeated rows, NULL ids and extra columns pass through unchanged; an empty table gives an empty ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_blocks import text_blocks
from tessera.llm.text_measures import MEASURES, measure

#: Rule name -> condition on the struct of measurements under which a document fails. The position is
#: the rule's bit, so new rules go to the end.
RULES = {
    "too_few_words": lambda m: m.n_words < 50,
    "repeated_passages": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "many_symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "duplicate_lines": lambda m: 2 * m.n_dup_lines > m.n_lines,
    "mostly_capitals": lambda m: (m.n_upper > m.n_lower) & (m.n_upper > 20),
    "stuttering": lambda m: 100 * m.n_stutters > 20 * m.n_words,
    "doubled_end_marks": lambda m: 100 * m.n_end_marks > 20 * m.n_words,
    "odd_word_length": lambda m: (m.n_words > 0) & ((m.word_chars < 2 * m.n_words) | (m.word_chars > 20 * m.n_words)),
}


@dataclass(frozen=True)
class Policy:
    """A version of the filter: the rules whose failure rejects a document."""

    name: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", ("too_few_words", "repeated_passages"))
STANDARD = Policy("standard", tuple(RULES))


def _measured(texts: pa.Array) -> pa.Array:
    parts = [measure(block) for block in text_blocks(texts)]
    columns = [np.concatenate([part[name] for part in parts]) if parts else np.zeros(0) for name in MEASURES]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(MEASURES))


def with_ledger(docs: DataFrame, text: str = "text", measures: str = "measures", failed: str = "failed") -> DataFrame:
    """Adds the measurements (a struct) and the failure bits (a long) of each document."""
    schema = "struct<" + ", ".join(f"{name}: bigint" for name in MEASURES) + ">"
    measured = F.arrow_udf(_measured, schema)
    bits = [F.when(fails(F.col(measures)), 1 << i).otherwise(0).cast("bigint") for i, fails in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return docs.withColumn(measures, measured(F.col(text))).withColumn(failed, total)


def rejected(policy: Policy, failed: str = "failed") -> Column:
    """Whether the policy rejects a document, read from its failure bits."""
    return F.col(failed).bitwiseAND(F.lit(policy.mask).cast("bigint")) != 0


def ablation(ledger: DataFrame, policy: Policy, failed: str = "failed") -> DataFrame:
    """For each rule of the policy: documents failing it, and those that only it rejects.

    The ledger is first counted per distinct combination of bits (at most two to the number of rules).
    """
    combos = ledger.groupBy(F.col(failed).bitwiseAND(F.lit(policy.mask).cast("bigint")).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("bigint").alias("bit"))
                      for r in policy.rules])
    rows = combos.select("bits", "count", F.explode(rules).alias("r"))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return rows.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_failed_alone"))


def judge(docs: DataFrame, policy: Policy = STANDARD, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its counts, whether the base rules fail, and the policy's verdict."""
    ledger = with_ledger(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    counts = [F.col(f"measures.{name}").alias(name) for name in MEASURES[:5]]
    return ledger.select("doc_id", *counts, rejected(BASE).alias("base_failed"),
                         (~rejected(BASE) & ~rejected(policy)).alias("kept"), "failed")
