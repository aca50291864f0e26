"""Consolidation of free-text menu categories by ordered pattern rules.

A rule is a label and a pattern, a regular expression matched anywhere in the
lower-cased raw label.  The first matching rule wins and a label no rule
matches (or a NULL label) gets the default.  A table of rules enters the plan
as one array, so its rows never pass through the driver and may be many; a short
list of rules becomes one ``CASE WHEN`` expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LABEL = "Other"

# A character that is neither a letter nor a digit, or an end of the label.
_WORD_EDGE_BEFORE = r"(^|[^\p{L}\p{N}])"
_WORD_EDGE_AFTER = r"([^\p{L}\p{N}]|$)"


def rules_from_table(rules: DataFrame) -> Column:
    """The rules of a ``(rule_order, label, pattern)`` table in order, as an array column."""
    rule = F.struct("rule_order", "label", "pattern")
    return rules.agg(F.sort_array(F.collect_list(rule))).scalar()


def whole_word(pattern: str) -> str:
    """The pattern restricted to matches bounded by non-alphanumerics."""
    return f"{_WORD_EDGE_BEFORE}(?:{pattern}){_WORD_EDGE_AFTER}"


def _first_match(text: Column, rules: Column, default: str, whole_words: bool) -> Column:
    def matches(rule: Column) -> Column:
        pattern = rule["pattern"]
        if whole_words:
            pattern = F.concat(F.lit(f"{_WORD_EDGE_BEFORE}(?:"), pattern,
                               F.lit(f"){_WORD_EDGE_AFTER}"))
        return F.regexp_like(text, pattern)

    return F.coalesce(F.get(F.filter(rules, matches), F.lit(0))["label"], F.lit(default))


def classify_category(col, rules: Column | list[tuple[str, str]],
                      default: str = DEFAULT_LABEL, whole_words: bool = False) -> Column:
    """Label of the first rule whose pattern matches the lower-cased text.

    ``rules`` are an array column of rules, or ``(label, pattern)`` pairs.
    """
    text = F.lower(F.col(col) if isinstance(col, str) else col)
    if isinstance(rules, Column):
        return _first_match(text, rules, default, whole_words)
    expr = None
    for label, pattern in rules:
        pat = whole_word(pattern) if whole_words else pattern
        cond = text.rlike(pat)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def add_category(df: DataFrame, column: str, out: str, rules: Column | list[tuple[str, str]],
                 whole_words: bool = False) -> DataFrame:
    """``df`` with the category of ``column`` in ``out``."""
    if isinstance(rules, Column):
        # Spark takes a subquery as a column of its own, not inside a function over arrays.
        df = df.withColumn("_rules", rules)
        rules = F.col("_rules")
    return df.withColumn(out, classify_category(column, rules, whole_words=whole_words)).drop(
        "_rules")
