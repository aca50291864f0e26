"""Quality rules learned as a decision list over text statistics.

Statistics of every text (words, symbols, repeated lines and phrases) are
counted exactly.  On a sample of labelled documents, sequential covering
learns rules that recognise poor text: a rule grows by the threshold that
gains most, is pruned on rows it hasn't seen, and the rows it covers are set
aside for the next rule.  The list becomes one ordered Spark ``CASE``
expression, so judging a document costs a few comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caisse.llm.labelled import SAMPLE_ROWS, labelled_ids, with_labels
from caisse.llm.words import lines_of, shingles, sliced, sums_by_text, words_of

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
PHRASE_WORDS = 3
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

_U = np.uint64


def _repeats(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: does its text hold it more than once, and is it a later occurrence?"""
    text = np.repeat(np.arange(len(first) - 1, dtype=_U), np.diff(first))
    keys = (text << _U(48)) | (hashes >> _U(16))
    order = np.argsort(keys, kind="stable")
    later = np.zeros(len(keys) + 1, bool)
    later[1:-1] = keys[order][1:] == keys[order][:-1]
    several, again = np.empty(len(keys), bool), np.empty(len(keys), bool)
    again[order] = later[:-1]
    several[order] = later[:-1] | later[1:]
    return several, again


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the statistics of each text; all are 0 for a NULL text but ``n_lines``, 1.

    ``n_words`` counts runs of characters other than space and U+0009 to
    U+000D, ``word_chars`` their code points, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier
    line, and ``n_repeat_words`` the words inside phrases of three words that
    the text has twice or more.
    """
    symbols = np.zeros(256, bool)
    symbols[[ord(c) for c in SYMBOLS]] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in sliced(batches, "text"):
            data, offsets = texts
            words = words_of(texts)
            points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            marks = np.concatenate([[0], np.cumsum(symbols[data])])
            lines = lines_of(texts)
            has_word = (np.searchsorted(words.starts, lines.ends)
                        > np.searchsorted(words.starts, lines.starts))
            _, again = _repeats(lines.hashes, lines.first)
            phrases, starts = shingles(words.hashes, words.first, PHRASE_WORDS)
            several, _ = _repeats(phrases, starts)
            text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            at = (words.first[text] + np.arange(len(text)) - starts[text])[several]
            inside = np.zeros(len(words.hashes), bool)
            for step in range(PHRASE_WORDS):
                inside[at + step] = True
            columns = [np.diff(words.first),
                       sums_by_text(points[words.ends] - points[words.starts], words.first),
                       marks[offsets[1:]] - marks[offsets[:-1]],
                       sums_by_text(again & has_word, lines.first),
                       sums_by_text(inside, words.first), np.diff(lines.first)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c.astype(np.int64)) for c in columns)],
                ["id", *STATISTICS])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType),
                           *(T.StructField(c, T.LongType()) for c in STATISTICS)])
    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, schema)
    return out.withColumnRenamed("id", id_col)


def base_failed() -> Column:
    """Texts of under 50 words, or with over half of the words in repeated phrases."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def measures() -> dict[str, Column]:
    """The measures that rules compare with thresholds, by name."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / words,
        "words_per_line": F.col("n_words") / F.greatest(F.col("n_lines"), F.lit(1)),
        "words": F.col("n_words").cast("double"),
    }


class Test(NamedTuple):
    """``measure >= threshold``, or ``measure < threshold`` if not ``above``."""

    measure: str
    above: bool
    threshold: float


Rule = tuple[Test, ...]


def _covers(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(values.values()))), bool)
    for name, above, threshold in rule:
        out &= (values[name] >= threshold) == above
    return out


def _grow(values: dict[str, np.ndarray], poor: np.ndarray, cuts: dict[str, np.ndarray],
          longest: int) -> Rule:
    """Add the test with the highest information gain until only poor rows are covered."""
    rule: Rule = ()
    inside = np.ones(len(poor), bool)
    while len(rule) < longest and (good := int((inside & ~poor).sum())):
        bad = int((inside & poor).sum())
        before = np.log2(max(bad, 1e-9) / (bad + good))
        best, gain = None, 1e-6
        for name, thresholds in cuts.items():
            x = values[name][inside]
            order = np.sort(x[poor[inside]]), np.sort(x[~poor[inside]])
            below = [np.searchsorted(part, thresholds) for part in order]
            for above in (True, False):
                p, n = ((len(o) - b if above else b) for o, b in zip(order, below, strict=True))
                gains = p * (np.log2(np.maximum(p, 1e-9) / np.maximum(p + n, 1)) - before)
                at = int(np.argmax(gains))
                if gains[at] > gain:
                    best, gain = Test(name, above, float(thresholds[at])), gains[at]
        if best is None:
            break
        # In the middle of the gap between the values on both sides.
        x = values[best.measure][inside]
        under, over = x[x < best.threshold], x[x >= best.threshold]
        if len(under) and len(over):
            best = best._replace(threshold=float((under.max() + over.min()) / 2))
        rule += (best,)
        inside &= _covers((best,), values)
    return rule


def learn_rules(values: dict[str, np.ndarray], poor: np.ndarray, min_precision: float = 0.9,
                max_rules: int = 12, longest: int = 4, cuts: int = 128) -> list[Rule]:
    """Ordered rules for poor text; none if no rule is precise enough on held-back rows.

    Every third row is held back from growing.  A rule is cut to the prefix
    that separates these rows best, and learning ends with the first rule
    whose precision there is under ``min_precision``.
    """
    rules: list[Rule] = []
    left = np.ones(len(poor), bool)
    held = np.arange(len(poor)) % 3 == 0
    points = {name: np.unique(np.quantile(x, np.linspace(0, 1, cuts))) if len(x) else x
              for name, x in values.items()}
    while len(rules) < max_rules and (left & poor & ~held).any():
        grow = left & ~held
        rule = _grow({k: v[grow] for k, v in values.items()}, poor[grow], points, longest)
        best, worth, precision = (), -1.0, 0.0
        for size in range(1, len(rule) + 1):
            inside = _covers(rule[:size], values) & left & held
            bad, good = int((inside & poor).sum()), int((inside & ~poor).sum())
            if bad and (bad - good) / (bad + good) > worth:
                best, worth, precision = rule[:size], (bad - good) / (bad + good), bad / (bad + good)
        if not best or precision < min_precision:
            break
        rules.append(best)
        left &= ~_covers(best, values)
    return rules


def rule_number(rules: list[Rule]) -> Column:
    """Number (from 1) of the first rule that a row's measures meet, or 0."""
    by_name = measures()
    out = F.lit(0)
    for number, rule in reversed(list(enumerate(rules, 1))):
        met = F.lit(True)
        for name, above, threshold in rule:
            met &= (by_name[name] >= threshold) if above else (by_name[name] < threshold)
        out = F.when(met, number).otherwise(out)
    return out


def fit_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              label_col: str = "quality", max_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules learned from at most about ``max_rows`` labelled documents (label 0: poor)."""
    ids = labelled_ids(labels, label_col, max_rows=max_rows)
    known = with_labels(text_statistics(
        with_labels(docs, ids, id_col).select(id_col, text_col), id_col, text_col), ids, id_col)
    rows = known.where(~base_failed()).select(
        F.col(id_col).alias("id"), "label", *[c.alias(n) for n, c in measures().items()]).toPandas()
    rows = rows.sort_values(list(rows.columns), ignore_index=True)
    rows = rows.iloc[np.random.default_rng(7).permutation(len(rows))]
    return learn_rules({name: rows[name].to_numpy(np.float64) for name in measures()},
                       (rows["label"] == 0).to_numpy())


def judge(docs: DataFrame, rules: list[Rule], id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``id_col``, the statistics, ``base_failed``, ``rule`` (0: none met) and ``kept``."""
    return (text_statistics(docs, id_col, text_col)
            .withColumn("base_failed", base_failed()).withColumn("rule", rule_number(rules))
            .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0)))


def keep_good(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose texts fail neither the base rule nor a learned one."""
    others = [c for c in docs.columns if c != text_col]
    row = F.struct(*others, F.col(text_col)).alias("row")
    judged = text_statistics(docs.select(row, F.col(text_col).alias("text")), "row")
    return judged.where(~base_failed() & (rule_number(rules) == 0)).select(
        *[F.col("row")[c].alias(c) for c in docs.columns])
