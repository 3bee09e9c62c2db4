"""Tracker rules: flattening the catalogue and first-match attribution.

The catalogue is a small configuration table. It is flattened with Spark, then its
distinct rules are brought to the driver, behind a size check, and compiled into one
JVM expression per use: a regex alternation for the gate and an ordered chain of
`contains` / `regexp_like` tests for attribution. Candidate rows are then matched
map-side with no join, no shuffle and no Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Characters (and the double dot) that make a rule a regular expression in attribution.
REGEX_SIGNS = ["*", "..", "\\", "?", "{", "}", "[", "]", "+", "^", "$", "=", ">", "!", "&"]

# Label of a gated row that no rule attributes.
NOT_DETECTED = "(not detected for None)"

# Rules in one compiled expression; longer lists take several.
RULES_PER_EXPRESSION = 2_000


def is_regex_rule(col) -> Column:
    """True when the rule holds any regex sign or two dots in a row."""
    c = F.col(col) if isinstance(col, str) else col
    test = None
    for sign in REGEX_SIGNS:
        t = c.contains(sign)
        test = t if test is None else test | t
    return test


def flatten_rules(trackers: DataFrame, source: str, array_column: str) -> DataFrame:
    """Distinct rules of one list, each owned by the first entry naming it.

    Entries with `source` equal to the list name are flattened in (entry_ord, position)
    order, empty strings dropped. `rule_ord` is the 0-based rank of a rule's first
    occurrence. The catalogue has a fixed, small size, so the final ranking window runs
    on a handful of rows.
    """
    flat = (
        trackers.where(F.col("source") == source)
        .select(
            "entry_ord",
            "name",
            F.posexplode(F.coalesce(F.col(array_column), F.array().cast("array<string>"))).alias(
                "pos", "rule"
            ),
        )
        .where(F.col("rule").isNotNull() & (F.col("rule") != ""))
    )
    first = flat.groupBy("rule").agg(
        F.min_by(F.struct("entry_ord", "pos", "name"), F.struct("entry_ord", "pos")).alias("f")
    )
    w = Window.orderBy(F.col("f.entry_ord"), F.col("f.pos"))
    return first.select(
        "rule",
        (F.row_number().over(w) - 1).cast("int").alias("rule_ord"),
        F.col("f.name").alias("tracker_name"),
        is_regex_rule("rule").alias("is_regex"),
    )


def class_rules(trackers: DataFrame, source: str) -> DataFrame:
    """Class-signature rules of list `source`: rule, rule_ord, tracker_name, is_regex."""
    return flatten_rules(trackers, source, "class_signatures")


def domain_rules(trackers: DataFrame, source: str) -> DataFrame:
    """Domain rules of list `source`, with `in_gate` for rules holding a dot."""
    return flatten_rules(trackers, source, "domain_names").withColumn(
        "in_gate", F.col("rule").contains(".")
    )


def rules_of_all_lists(trackers: DataFrame) -> DataFrame:
    """Domain and class rules of every list: kind, list_name, rule, rule_ord, value.

    Each list is flattened as `flatten_rules` does; value is the name of the rule's first owner.
    """
    rules = None
    for kind, column in (("domain", "domain_names"), ("class", "class_signatures")):
        flat = trackers.select("source", "entry_ord", "name", F.posexplode(column).alias("pos", "rule")).where("rule != ''")
        first = flat.groupBy("source", "rule").agg(F.min(F.struct("entry_ord", "pos", "name")).alias("f"))
        place = F.row_number().over(Window.partitionBy("source").orderBy("f.entry_ord", "f.pos")) - 1
        found = first.select(
            F.lit(kind).alias("kind"), F.col("source").alias("list_name"), "rule", place.cast("int").alias("rule_ord"), F.col("f.name").alias("value")
        )
        rules = found if rules is None else rules.union(found)
    return rules


@dataclass(frozen=True)
class Rule:
    ord: int
    rule: str
    tracker: str
    is_regex: bool


def collect_rules(rules: DataFrame) -> list[Rule]:
    """Bring a flattened rule table to the driver, in rule order.

    The catalogue is a hand-kept list whose size does not follow the corpus.
    """
    rows = rules.select("rule_ord", "rule", "tracker_name", "is_regex").orderBy("rule_ord").collect()
    out = [Rule(r.rule_ord, r.rule, r.tracker_name, bool(r.is_regex)) for r in rows]
    for r in out:
        try:
            re.compile(r.rule.replace(".", "\\."))
        except re.error as exc:
            raise ValueError(f"tracker rule {r.rule!r} is not a valid pattern: {exc}") from exc
    return out


def sql_literal(value: str) -> str:
    """A Spark SQL string literal holding `value` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _escape_dots(pattern: str) -> str:
    return pattern.replace(".", "\\.")


def is_regex_text(rule: str) -> bool:
    """Whether attribution reads a rule as a regular expression."""
    return any(sign in rule for sign in REGEX_SIGNS)


def regex_test(text_col: str, rule: str) -> Column:
    """Attribution's test of one regex rule on a lower-cased text."""
    return F.expr(f"regexp_like(`{text_col}`, {sql_literal(_escape_dots(rule.lower()))})")


def class_gate(class_col, rules: list[Rule]) -> Column:
    """Class name starts, case-sensitively, with any signature (dots literal)."""
    if not rules:
        return F.lit(False)
    pattern = "|".join("^(" + _escape_dots(r.rule) + ")" for r in rules)
    return class_col.rlike(pattern)


# Characters with a regex meaning once dots are made literal.
_REGEX_SYNTAX = set("\\^$|?*+()[]{}")


def domain_gate(line_col: str, rules: list[Rule], lowered: bool = False) -> Column:
    """Lower-cased line matches any dotted rule read as a regex with literal dots.

    Rules without regex syntax reduce to substring tests, which are far cheaper than
    one large alternation; only the remaining rules form a regex. Substring rules are
    grouped by their tail from the last dot (such as `.net`): a line can hold a rule
    only if it holds that tail, so each line tests the few tails and then only the
    rules of the tails it holds. The rule itself is not lower-cased, so an upper-case
    rule admits nothing.
    """
    dotted = [r for r in rules if "." in r.rule]
    if not dotted:
        return F.lit(False)
    low = f"`{line_col}`" if lowered else f"lower(`{line_col}`)"
    literal = [r.rule for r in dotted if not (set(r.rule) & _REGEX_SYNTAX)]
    pattern = "|".join("(" + _escape_dots(r.rule) + ")" for r in dotted if set(r.rule) & _REGEX_SYNTAX)
    by_tail: dict[str, list[str]] = {}
    for x in literal:
        by_tail.setdefault(x[x.rindex(".") :], []).append(x)
    tests = []
    for tail, group in by_tail.items():
        inner = " OR ".join(f"contains({low}, {sql_literal(x)})" for x in group)
        tests.append(f"(contains({low}, {sql_literal(tail)}) AND ({inner}))")
    if pattern:
        tests.append(f"regexp_like({low}, {sql_literal(pattern)})")
    return F.expr(" OR ".join(tests))


def first_match(text_col: str, rules: list[Rule], lowered: bool = False) -> Column:
    """Struct (rule, tracker) of the first rule, in rule order, found in lower(text).

    Literal rules are lower-cased substrings; regex rules are lower-cased with dots
    made literal. Null when no rule is found. The chain is written as SQL CASE expressions,
    parsed once by Spark; a long list takes several, tried in order.
    """
    if not rules:
        return F.lit(None).cast("struct<rule:string,tracker:string>")
    low = f"`{text_col}`" if lowered else f"lower(`{text_col}`)"
    branches = []
    for r in rules:
        crit = r.rule.lower()
        if is_regex_text(crit):
            test = f"regexp_like({low}, {sql_literal(_escape_dots(crit))})"
        else:
            test = f"contains({low}, {sql_literal(crit)})"
        value = f"named_struct('rule', {sql_literal(r.rule)}, 'tracker', {sql_literal(r.tracker)})"
        branches.append(f"WHEN {test} THEN {value}")
    parts = [branches[k : k + RULES_PER_EXPRESSION] for k in range(0, len(branches), RULES_PER_EXPRESSION)]
    return F.coalesce(*(F.expr("CASE " + " ".join(part) + " END") for part in parts))
