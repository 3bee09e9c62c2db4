"""The domain gate admits exactly the lines a plain per-rule check admits."""

from __future__ import annotations

import re

from droidsift.operators.rules import Rule, domain_gate

# Made-up rules: shared and unique tails, a rule ending in a dot, a leading dot, an
# upper-case rule (admits nothing), a dotless rule (not in the gate) and regex rules.
RULES = [
    "ads.alpha.test",
    "api.alpha.test",
    "beta.invalid",
    "track.",
    ".gamma.net",
    "Upper.example.org",
    "nodots",
    "m[0-9]+.delta.test",
    "(collect|events).omega.invalid",
]

LINES = [
    'const-string v0, "https://ads.alpha.test/x"',
    'const-string v0, "https://API.ALPHA.TEST/x"',
    'const-string v0, "http://beta.invalid"',
    'const-string v0, "http://track.me/now"',
    'const-string v0, "http://x.gamma.net/"',
    'const-string v0, "http://upper.example.org/"',
    'const-string v0, "http://nodots/"',
    'const-string v0, "http://m42.delta.test/a"',
    'const-string v0, "http://events.omega.invalid/"',
    'const-string v0, "http://alpha.test/"',
    'const-string v0, "http://other.test/"',
    "",
    None,
]

REGEX_SYNTAX = set("\\^$|?*+()[]{}")


def _expected(line):
    if line is None:
        return None
    low = line.lower()
    for rule in RULES:
        if "." not in rule:
            continue
        if set(rule) & REGEX_SYNTAX:
            if re.search(rule.replace(".", "\\."), low):
                return True
        elif rule in low:
            return True
    return False


def test_gate_matches_per_rule_check(spark):
    rules = [Rule(i, r, f"t{i}", False) for i, r in enumerate(RULES)]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(LINES)], "id int, line string")
    got = {r.id: r.ok for r in df.select("id", domain_gate("line", rules).alias("ok")).collect()}
    assert got == {i: _expected(x) for i, x in enumerate(LINES)}
    assert sum(1 for v in got.values() if v) >= 6
