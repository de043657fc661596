"""Quality rules learned from labelled documents as an ordered decision list.

Sequential covering: a rule is grown as a conjunction of thresholds on text
statistics until it covers only bad documents, pruned on rows kept aside, and
accepted if it stays precise there; the rows it covers are then removed and the
next rule is grown. The result reads as ``if ... reject, else if ... reject,
else keep`` and is applied as one Spark conditional expression.

NULL and empty texts have all-zero statistics and are judged like any other row.
Without labelled rows of both kinds no rule is learned and every document is kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.llm.labelled import MAX_FIT_ROWS, labelled_sample
from matchlens.llm.text_stats import shape_features, text_statistics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def mask(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return (table[self.feature] > self.threshold) == self.above

    def column(self, features: dict[str, Column]) -> Column:
        c = features[self.feature]
        return c > self.threshold if self.above else c <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, table: dict[str, np.ndarray], n: int) -> np.ndarray:
    return reduce(np.logical_and, (c.mask(table) for c in rule), np.ones(n, bool))


def _best_condition(table, bad, inside, cuts) -> Condition | None:
    """The threshold with the largest information gain over the rows still inside the rule."""
    p0, n0 = bad[inside].sum(), (~bad[inside]).sum()
    base, best, found = np.log2(p0 / (p0 + n0)), 1e-9, None
    for feature, thresholds in cuts.items():
        over = table[feature][inside][:, None] > thresholds
        p, n = over[bad[inside]].sum(0), over[~bad[inside]].sum(0)
        for above, pp, nn in ((True, p, n), (False, p0 - p, n0 - n)):
            gain = pp * (np.log2(np.maximum(pp, 1e-9) / np.maximum(pp + nn, 1e-9)) - base)
            k = int(np.argmax(gain))
            if gain[k] > best:
                best, found = gain[k], Condition(feature, above, float(thresholds[k]))
    return found


def learn_rules(
    table: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.9, min_covered: int = 3,
    max_conditions: int = 4, n_cuts: int = 64,
) -> list[Rule]:
    """An ordered list of rules that cover the rows marked ``bad``.

    Every third row is kept aside for pruning and acceptance.
    """
    n = len(bad)
    left, aside = np.ones(n, bool), np.arange(n) % 3 == 2
    # Halfway between neighbouring quantiles, so that no threshold sits on an observed value.
    cuts = {}
    for k, v in table.items():
        q = np.unique(np.quantile(v, np.linspace(0, 1, n_cuts + 1))) if n else np.array([])
        cuts[k] = (q[1:] + q[:-1]) / 2
    cuts = {k: v for k, v in cuts.items() if len(v)}
    rules: list[Rule] = []
    while (left & ~aside & bad).sum() >= min_covered:
        rule, inside = (), left & ~aside
        while len(rule) < max_conditions and (inside & ~bad).any():
            condition = _best_condition(table, bad, inside, cuts)
            if condition is None:
                break
            rule += (condition,)
            inside = inside & condition.mask(table)
        if not rule:
            break

        def worth(r: Rule) -> float:
            hit = _covers(r, table, n) & left & aside
            return ((hit & bad).sum() - (hit & ~bad).sum()) / max(hit.sum(), 1)

        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth)
        hit = _covers(rule, table, n) & left
        if (hit & bad).sum() < min_covered or (hit & bad).sum() < min_precision * hit.sum():
            break
        rules.append(rule)
        left &= ~hit
    return rules


def learn_from_labels(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_FIT_ROWS) -> list[Rule]:
    """Rules for documents labelled ``quality = 0``, from at most ``max_rows`` labelled documents.

    Only their statistics, a few numbers per row, reach the driver.
    """
    sample = labelled_sample(docs, labels, "quality", max_rows).select("doc_id", "label", text_statistics(F.col("text")).alias("s"))
    features = shape_features(F.col("s"))
    rows = sample.select("doc_id", "label", *[c.alias(k) for k, c in features.items()]).toPandas()
    # Ordered by a mix of the id, so that the rows kept aside are a fair share and reruns agree.
    rows = rows.iloc[np.lexsort((rows["doc_id"], rows["doc_id"].to_numpy() * 2654435761 % 2**32))]
    return learn_rules({k: rows[k].to_numpy(float) for k in features}, rows["label"].to_numpy() == 0)


def rejected(rules: list[Rule], stats: Column) -> Column:
    """The decision list as one conditional expression: the number of the first rule that fires, else NULL."""
    features = shape_features(stats)
    fired = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        fired = F.when(reduce(Column.__and__, (c.column(features) for c in rule)), F.lit(k)).otherwise(fired)
    return fired


def base_failed(stats: Column) -> Column:
    """Too short to judge, or more than a fifth of the words repeated."""
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"])


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``(doc_id, stats, base_failed, rule, kept)`` for every row of ``docs``."""
    stats = F.col("stats")
    return docs.select("doc_id", text_statistics(F.col("text")).alias("stats")).select(
        "doc_id", "stats", base_failed(stats).alias("base_failed"), rejected(rules, stats).alias("rule")
    ).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    stats = text_statistics(F.col("text"))
    return docs.where(~base_failed(stats) & rejected(rules, stats).isNull())
