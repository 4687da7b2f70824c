"""Quality rules kept as a ledger: every rule is evaluated once, its measurement is stored and its
failure sets one bit. Policies are bit masks, so a new version of a policy, or the effect of leaving
one rule out of it, needs only the ledger and not the texts."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyframe.llm.text import map_texts

BLANKS = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"

MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a window of ``width`` words found twice or more in ``words``."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if seen[window] > 1:
            covered += start + width - max(start, end)
            end = start + width
    return covered


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text; all 0 for a null or empty one."""
    if not text:
        return (0,) * 6
    words = text.encode().split()  # bytes split at exactly the ASCII blanks
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
    )


# Rule name -> when it fails. The position in this mapping is the rule's bit, so rules are only
# ever added at the end. Ratios are written as products, so they hold for empty texts too.
RULES: dict[str, Column | str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "many_words": "n_words > 100000",
}


@dataclass(frozen=True)
class Policy:
    """A named version of the rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE = Policy("base", ("few_words", "repeated_windows"))
POLICIES = (
    BASE,
    Policy("prose-1", (*BASE.rules, "many_symbols", "repeated_lines", "short_words", "long_words")),
)


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, measurements, failures) of every document; bit i of ``failures`` is rule i of ``RULES``.

    A null or empty text has no words and fails ``few_words`` alone. Equal rows give equal entries.
    """
    measured = map_texts(docs, MEASURES, lambda: measure, id_col, text_col)
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("long"))


def passes(policy: Policy) -> Column:
    """True for the ledger entries that break no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """(version, rule, failing, failing_alone): how many documents each rule of a policy rejects, and
    how many of them would be kept without it. One pass of partial sums over the ledger."""
    mine = F.col("failures").bitwiseAND(F.lit(policy.mask))
    sums = []
    for rule in policy.rules:
        bit = 1 << list(RULES).index(rule)
        sums += [
            F.count_if(mine.bitwiseAND(F.lit(bit)) != 0).alias(f"any_{rule}"),
            F.count_if(mine == bit).alias(f"alone_{rule}"),
        ]
    entries = [
        F.struct(
            F.lit(policy.version).alias("version"),
            F.lit(rule).alias("rule"),
            F.col(f"any_{rule}").alias("failing"),
            F.col(f"alone_{rule}").alias("failing_alone"),
        )
        for rule in policy.rules
    ]
    return ledger.agg(*sums).select(F.inline(F.array(*entries)))


def apply_rules(docs: DataFrame, policy: Policy = POLICIES[-1], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ledger with ``base_failed`` and ``kept``, the verdict of ``policy`` on top of the base rules."""
    return rule_ledger(docs, id_col, text_col).withColumns(
        {"base_failed": ~passes(BASE), "kept": passes(BASE) & passes(policy)}
    )
