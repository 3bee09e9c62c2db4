"""Benchmark containment, pseudonyms and licences on hand-made rows.

All personal data below is invented for the tests.
"""

from __future__ import annotations

import random
import re
import time
from datetime import date, datetime

from pyspark.sql import functions as F

from droidsift.llm import contamination, licences, pseudonyms


def shingles(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def test_containment_equals_all_pairs(spark):
    rng = random.Random(3)
    run = lambda n: [rng.choice("abcdefgh") + str(rng.randrange(9)) for _ in range(n)]
    items = [(i, run(rng.choice([3, 5, 6, 12, 40, 150]))) for i in range(40)]
    docs = [(0, None), (1, ""), (2, "a b"), (None, " ".join(items[5][1]))]
    for i in range(3, 120):
        _, item = rng.choice(items)
        passage = [w if rng.random() > rng.choice([0, 0.02, 0.1]) else "new" for w in item]
        docs.append((i, " ".join(run(rng.randrange(300)) + passage + run(rng.randrange(300)))))
    texts = [(i, " ".join(words)) for i, words in items] + [(None, "w " * 9), (50, None), (51, "B2"), (52, " ")]
    want = set()
    for doc_id, text in docs:
        held = {width: shingles(text, width) for width in range(6)}
        for item_id, item in texts:
            width = min(5, len((item or "").split()))
            own, held_runs = shingles(item, width) if width else set(), held[width]
            if own and None not in (doc_id, item_id) and 100 * len(own & held_runs) >= 80 * len(own):
                want.add((doc_id, item_id, len(own & held_runs), len(own)))
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs + docs[-1:]], "doc_id long, text string, item_id int")
    got = contamination.find_benchmark_items(frame, spark.createDataFrame(texts, "item_id long, text string"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    assert {len((dict(texts)[item_id]).split()) for _, item_id, _, _ in want} >= {1, 3, 5}
    assert contamination.find_benchmark_items(frame.limit(0), frame.select("item_id", "text")).count() == 0


def check_digit_holds(number):
    digits = [int(c) for c in reversed(re.sub("[^0-9]", "", number))]
    return sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0


def replaced(spark, texts, key="k"):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_replaced string")
    rows = pseudonyms.pseudonymise(docs, key).orderBy("doc_id").collect()
    return [r.text for r in rows], [r.n_replaced for r in rows]


def test_pseudonyms_keep_formats(spark):
    texts = [
        "pay 4111111111111111 now",
        "pay 4111-1111-1111-1111, then card 4111111111111112.",
        "call +1 (212) 555-0134 or 212-555-0134",
        "from 10.20.30.40 on 1999-12-31",
        "mail Ann.Lee7@shop3.example.com!",
        'password=0a1b2c3d4e5f token = "00ff00ff00ff00ff00ff00ff00ff"',
        "version 2.0, 12 apples, 3.14159265358979 and 2023-02-30",
        None,
        "",
    ]
    new, counts = replaced(spark, texts)
    assert counts == [1, 2, 2, 2, 1, 2, 1, 0, 0]
    shape = lambda text: re.sub("[0-9]", "9", re.sub("[a-z]", "a", text.lower()))
    for before, after in zip(texts[:5], new[:5], strict=True):
        assert before != after
        if "10.20" not in before:
            assert shape(before) == shape(after)
    card, cards = new[0].split()[1], re.findall("[0-9-]{10,}", new[1])
    assert check_digit_holds(card) and not check_digit_holds(cards[1])
    assert cards[0].replace("-", "") == card
    address, day = re.match(r"from ([0-9.]+) on (\S+)$", new[3]).groups()
    assert all(int(byte) < 256 for byte in address.split(".")) and len(address.split(".")) == 4
    assert 1900 <= date.fromisoformat(day).year < 2100
    assert new[6:] == texts[6:]
    assert replaced(spark, texts)[0] == new
    assert replaced(spark, texts, "other")[0][0] != new[0]


def test_other_ways_of_writing(spark):
    """Made-up dates, accounts, cards and passwords, each replaced within its own format."""
    dates = ["31.12.1999", "12/31/1999", "31/12/1999", "1999/12/31"]
    others = ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "3782-822463-10005", "password=Hunter2!xyz"]
    new, counts = replaced(spark, dates + others)
    assert counts == [1] * 8
    shape = lambda text: re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))
    assert all(a != b and shape(a) == shape(b) for a, b in zip(dates + others, new, strict=True))
    for text, form in zip(new, ["%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y", "%Y/%m/%d"]):
        datetime.strptime(text, form)
    for iban in new[4:6]:
        plain = iban.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    assert check_digit_holds(new[6]) and new[7].startswith("password=")


def test_numbers_without_valid_check_digits_stay(spark):
    """Made-up numbers that only look personal, next to others that are."""
    plain = ["order 123456789", "at 1700000000", "ISBN 9780306406157", "pages 100-200-3000", "id 4111111111111112", "DE88370400440532013000"]
    named = ["phone: 123456789", "Account no. 1700000000", "card 4111111111111112", "020 7946 0958", "219-09-9999"]
    new, counts = replaced(spark, plain + named)
    assert new[: len(plain)] == plain and counts == [0] * len(plain) + [1] * len(named)
    assert all(a != b and a.split()[0][:4] == b.split()[0][:4] for a, b in zip(named[:3], new[len(plain) :], strict=False))


def test_long_runs_without_spaces_take_linear_time(spark):
    """One made-up text like embedded data, which a pattern that starts again everywhere takes hours for."""
    run = "aB3+x.Y9" * 125_000
    started = time.monotonic()
    new, counts = replaced(spark, [run + "@", f"{run} a@example.com"])
    assert new[0] == run + "@" and new[1].startswith(run + " ") and counts == [0, 1]
    assert time.monotonic() - started < 120


def test_different_values_stay_different(spark):
    days = spark.range(pseudonyms._DAYS).select(F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")), "yyyy-MM-dd").alias("v"))
    sample = days.where("v like '%-03-%'")
    assert sample.select(pseudonyms.pseudonym(F.col("v"), "k")).distinct().count() == sample.count()
    numbers = spark.range(3000).select((F.col("id") + 123456000).cast("string").alias("v"))
    assert numbers.select(pseudonyms.pseudonym(F.col("v"), "k").alias("p")).where("length(p) = 9").distinct().count() == 3000


def test_licences(spark):
    texts = {
        1: "Some text.\nLicensed under the Apache License, Version 2.0. You may not use this file except in compliance with the License.",
        2: "Released under the MIT License.\nAll rights reserved.",
        3: "This work is licensed under the GNU General Public License, version 3.",
        4: "A talk about the licence of drivers. Nothing else",
        5: None,
        6: "",
        7: "All rights reserved. Licensed under CC BY-NC 4.0.",
        8: "LICENSED UNDER CC BY-SA 4.0",
    }
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, licences int")
    got = {r.doc_id: r.licences for r in licences.recognise_licences(docs).collect()}
    assert got == {
        1: ["Apache-2.0"],
        2: ["MIT", "All rights reserved"],
        3: ["GPL-3.0"],
        4: [],
        5: [],
        6: [],
        7: ["CC-BY-NC-4.0", "All rights reserved"],
        8: ["CC-BY-SA-4.0"],
    }


def test_standard_notices(spark):
    """Notices as they stand in source files, wrapped and in comments."""
    mit = """MIT License

Copyright (c) 2020 A. Holder

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice."""
    gpl = """# This program is free software{} you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation{} either version {} of the License, or
# (at your option) any later version."""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""
    texts = [mit, bsd, gpl.format(":", ",", 3), gpl.format(";", ";", 2), mpl, "Released under the MIT License\nand more text"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licences for r in licences.recognise_licences(docs).collect()}
    assert [got[i] for i in range(len(texts))] == [["MIT"], ["BSD"], ["GPL-3.0"], ["GPL-2.0"], ["MPL-2.0"], ["MIT"]]


def test_short_statements(spark):
    """Licence lines with different subjects, verbs and ways to write the name."""
    lesser = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""
    affero = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU Affero General Public License as published
    by the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version."""
    isc = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice.
3. Neither the name of Example Widgets Ltd. nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission."""
    cases = [
        ("This file is licensed under the MIT License.", ["MIT"]),
        ("Distributed under the MIT license.", ["MIT"]),
        ("// SPDX-License-Identifier: MIT", ["MIT"]),
        ("Code released under the Apache License, Version 2.0.", ["Apache-2.0"]),
        ("This project is licensed under the BSD 3-Clause License", ["BSD-3-Clause"]),
        (lesser, ["LGPL-2.1"]),
        (affero, ["AGPL-3.0"]),
        (isc, ["ISC"]),
        (bsd, ["BSD-3-Clause"]),
        ("# SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0"]),
        ("The data are available under a Creative Commons Attribution 4.0\nInternational License.", ["CC-BY-4.0"]),
        ("Licensed under GPLv2, see COPYING", ["GPL-2.0"]),
        ("The album was released under the bridge, by public demand.", []),
        ("She has a driving license and permission to park under the MIT building.", []),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: r.licences for r in licences.recognise_licences(docs).collect()}
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]
    assert licences.recognise_licences(docs.limit(0)).count() == 0


def test_statements_without_the_word_licence(spark):
    cases = [
        ("Released under the GNU GPL v3.", ["GPL-3.0"]),
        ("Published under EUPL 1.2", ["EUPL-1.2"]),
        ("The fonts are distributed under the terms of the OFL 1.1.", ["OFL-1.1"]),
        ("0. You just DO WHAT THE FUCK YOU WANT TO.", ["WTFPL"]),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: r.licences for r in licences.recognise_licences(docs).collect()}
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]


def test_every_licence_is_recognised_by_its_identifier(spark):
    names = [name for name in licences.NAMES if name != "Public domain"]
    docs = spark.createDataFrame([(i, f"SPDX-License-Identifier: {name}") for i, name in enumerate(names)], "doc_id long, text string")
    got = {r.doc_id: r.licences for r in licences.recognise_licences(docs).collect()}
    assert len(names) >= 30 and [got[i] for i in range(len(names))] == [[name] for name in names]
