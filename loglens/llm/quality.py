"""Quality rules learned from labelled documents as a readable decision list."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.columns import with_computed
from loglens.llm.hashing import window_hashes, word_hashes

_SPACES, _SYMBOLS = b" \t\n\x0b\x0c\r", b"#*$%&|<>"
STATISTICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "n_upper long, n_marks long")

#: What rules may test, each a number that does not grow with the text.
MEASURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
}


def _statistics(text: bytes | None) -> tuple[int, ...]:
    data = text or b""
    words = word_hashes(data)
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = np.zeros(len(words), bool)
    windows = window_hashes(words, 3)
    if windows.size:
        _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(counts[which] > 1)
        for k in range(3):
            repeated[starts + k] = True
    count = lambda chars: sum(data.count(c) for c in chars)
    upper = np.frombuffer(data, np.uint8)
    return (len(words), len(data.decode("utf-8", "replace")) - count(_SPACES), count(_SYMBOLS),
            len(lines) - len(set(lines)), int(repeated.sum()),
            int(((upper >= 65) & (upper <= 90)).sum()), count(b"!?"))


def text_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with counts over each whole text; null counts as empty.

    ``n_words`` (between white space), ``word_chars`` (characters in words),
    ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that
    equal an earlier one), ``n_repeat_words`` (words in three-word windows
    found more than once), ``n_upper`` (A-Z) and ``n_marks`` (``!`` and ``?``).
    """
    return with_computed(documents, F.col(text), STATISTICS, _statistics)


@dataclass(frozen=True)
class Condition:
    """``measure`` is above the threshold, or at most the threshold."""

    measure: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.measure]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value > self.threshold if self.above else value <= self.threshold


Rule = list[Condition]


def _covered(rule: Rule, table: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(table) for c in rule), rows)


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray, most: int) -> Rule:
    """Add the condition with the highest information gain until only bad rows are left."""
    rule: Rule = []
    while len(rule) < most and (rows & ~bad).any() and (rows & bad).any():
        share, best = np.log2((rows & bad).sum() / rows.sum()), (1e-9, None)
        for measure, values in table.items():
            for threshold in np.unique(np.quantile(values[rows], np.linspace(0, 1, 65))):
                for above in (True, False):
                    condition = Condition(measure, above, float(threshold))
                    left = rows & condition.holds(table)
                    if hits := (left & bad).sum():
                        gain = hits * (np.log2(hits / left.sum()) - share)
                        best = max(best, (gain, condition), key=lambda x: x[0])
        if best[1] is None:
            break
        rule.append(best[1])
        rows = rows & best[1].holds(table)
    return rule


def _prune(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> Rule:
    """Drop final conditions while that is no worse on rows the rule was not grown on."""
    def worth(part: Rule) -> float:
        hit = _covered(part, table, rows)
        return ((hit & bad).sum() - (hit & ~bad).sum()) / max(1, hit.sum())

    return max((rule[:k] for k in range(1, len(rule) + 1)), key=lambda part: (worth(part), -len(part)))


def labelled_sample(labels: DataFrame, bad: Column, key: str = "doc_id", max_examples: int = 20_000,
                    seed: int = 3) -> DataFrame:
    """``key`` and ``bad`` of at most ``max_examples`` rows with a label.

    They are those with the smallest seeded hashes of their keys, so reruns
    choose the same ones, and few enough to broadcast.
    """
    return labels.select(F.col(key), bad.cast("boolean").alias("bad")).dropna().orderBy(
        F.xxhash64(F.lit(seed), key), "bad").limit(max_examples)


def learn_rules(sample: DataFrame, min_purity: float = 0.9, max_conditions: int = 3) -> list[Rule]:
    """Rules for bad rows, in order, by sequential covering.

    ``sample`` is a bounded number of rows with the columns of
    :func:`text_statistics` and the label ``bad``. Each rule is grown on two
    thirds of them and pruned on the rest; the rows it covers are set aside
    before the next. A rule stays only if, with one bad and one good row added,
    ``min_purity`` of what it covers is bad. No labels give no rules.
    """
    sample = sorted(sample.select("bad", *[F.expr(e).cast("double").alias(m) for m, e in MEASURES.items()]).collect())
    labels = np.array([r["bad"] for r in sample], bool)
    table = {m: np.array([r[m] for r in sample], float) for m in MEASURES}
    # Rows are sorted, so every third one is like its neighbours.
    left, grows, rules = np.ones(len(sample), bool), np.arange(len(sample)) % 3 > 0, []
    while (left & labels).any():
        rule = _grow(table, labels, left & grows, max_conditions)
        if not rule:
            break
        rule = _prune(rule, table, labels, left & ~grows)
        hit = _covered(rule, table, left)
        if ((hit & labels).sum() + 1) / (hit.sum() + 2) < min_purity:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def keeps(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: false where a rule fits."""
    verdict = reduce(lambda chain, rule: chain.when(reduce(lambda a, b: a & b, (c.column() for c in rule)), False),
                     rules, F.when(F.lit(False), False))
    return verdict.otherwise(True)
