"""How the rules of a tracker list work together: which apply, which decide, which never do.

Attribution takes the first rule found in a text. An audit needs all of them. The literal
rules form one Aho-Corasick automaton, which finds every rule in a text in one pass however
many there are; the few rules with regular expressions are tested one by one by Spark, in the
same way as attribution does.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from droidsift.operators.rules import Rule, class_rules, collect_rules, domain_rules, is_regex_text, regex_test
from droidsift.plans.analyses import tracker_class_hits, tracker_domain_hits


def literal_rules_in(texts: DataFrame, rules: list[Rule]) -> DataFrame:
    """`texts` (text, matched, n) with the places of all literal rules found in text as `found`."""
    places: dict[str, list[int]] = {}
    for rule in rules:
        if not is_regex_text(rule.rule):
            places.setdefault(rule.rule.lower(), []).append(rule.ord)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for word, ords in places.items():
            automaton.add_word(word, ords)
        automaton.make_automaton()
        for batch in batches:
            found = [
                sorted({ord_ for _, ords in automaton.iter(text) for ord_ in ords}) if places else []
                for text in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))], [*batch.schema.names, "found"])

    return texts.mapInArrow(search, "text string, matched string, n long, found array<int>")


def _regex_rules_in(text: str, rules: list[Rule]) -> Column:
    tests = [F.when(regex_test(text, r.rule), F.lit(r.ord)) for r in rules if is_regex_text(r.rule)]
    return F.array_compact(F.array(*tests)) if tests else F.array().cast("array<int>")


def _audit(kind: str, hits: DataFrame, rules: DataFrame) -> DataFrame:
    """`hits` has one row per hit: text (lower-cased) and matched, the deciding rule or null."""
    known = collect_rules(rules)
    # Apps share much of their code, so equal texts are searched once.
    texts = hits.groupBy("text", "matched").agg(F.count(F.lit(1)).alias("n"))
    found = literal_rules_in(texts, known).withColumn("rule_ord", F.explode(F.concat("found", _regex_rules_in("text", known))))
    named = found.join(rules.select("rule_ord", "rule"), "rule_ord")
    decided = F.col("matched").eqNullSafe(F.col("rule"))
    counts = named.groupBy("rule_ord").agg(
        F.sum("n").alias("n_applied"),
        F.sum(F.when(decided, F.col("n")).otherwise(0)).alias("n_decided"),
        F.array_sort(F.collect_set(F.when(~decided, F.col("matched")))).alias("outranked_by"),
    )
    return rules.join(counts, "rule_ord", "left").select(
        F.lit(kind).alias("kind"),
        "rule",
        "rule_ord",
        "tracker_name",
        F.coalesce("n_applied", F.lit(0)).alias("n_applied"),
        F.coalesce("n_decided", F.lit(0)).alias("n_decided"),
        F.coalesce("outranked_by", F.array().cast("array<string>")).alias("outranked_by"),
    )


def tracker_rule_audit(app_files: DataFrame, tracker_rules: DataFrame, list_name: str = "main") -> DataFrame:
    """Per rule: on how many hits it applies and decides, and which rules outrank it.

    Hits are those of the tracker scans, each stored file or line once. A rule applies to a
    hit if attribution would find it there were it the only rule. Status is `unused` for a
    rule that never applies, `shadowed` for one that applies but never decides, else `used`.
    """
    by_line = tracker_domain_hits(app_files, tracker_rules, list_name).dropDuplicates(["apk_sha256", "relative_path", "line_no"])
    by_class = tracker_class_hits(app_files, tracker_rules, list_name).dropDuplicates(["apk_sha256", "relative_path"])
    audit = _audit(
        "domain", by_line.select(F.lower("line").alias("text"), F.col("matched_rule").alias("matched")), domain_rules(tracker_rules, list_name)
    ).union(
        _audit(
            "class",
            by_class.select(F.lower("class_name").alias("text"), F.col("matched_signature").alias("matched")),
            class_rules(tracker_rules, list_name),
        )
    )
    status = F.when(F.col("n_applied") == 0, "unused").when(F.col("n_decided") == 0, "shadowed").otherwise("used")
    return audit.withColumn("status", status)
