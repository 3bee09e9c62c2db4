"""Licence statements in documents, recognised sentence by sentence.

Texts are normalised and searched for the known licence sentences. These begin and end where
a line or sentence of the text does, and may be wrapped or punctuated in any way. Sentences
such as "this project is released under the terms of ..." are brought to one wording first,
so one entry per licence name covers them. What is left of a document is a short sequence of
sentence identifiers, and ordered rules name the licence for each known sequence. A rule takes
the sentences it explains, so a later, more general rule sees only the rest.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Licence: its version, if it has one, and the names it goes by, normalised (lower case, words only).
NAMES = {
    "Apache-2.0": ("2.0", ["apache license", "apache software license", "apache"]),
    "Apache-1.1": ("1.1", ["apache license", "apache software license", "apache"]),
    "MIT": ("", ["mit", "expat", "mit x11"]),
    "MIT-0": ("", ["mit 0", "mit no attribution"]),
    "ISC": ("", ["isc"]),
    "0BSD": ("", ["0bsd", "bsd zero clause", "zero clause bsd"]),
    "BSD-2-Clause": ("", ["bsd 2 clause", "2 clause bsd", "simplified bsd", "freebsd"]),
    "BSD-3-Clause": ("", ["bsd 3 clause", "3 clause bsd", "new bsd", "revised bsd", "modified bsd"]),
    "BSD-4-Clause": ("", ["bsd 4 clause", "4 clause bsd", "original bsd"]),
    "BSD": ("", ["bsd", "bsd style"]),
    "GPL-3.0": ("3.0", ["gnu general public license", "gnu gpl", "gpl"]),
    "GPL-2.0": ("2.0", ["gnu general public license", "gnu gpl", "gpl"]),
    "GPL": ("", ["gnu general public license", "gnu gpl", "gpl"]),
    "LGPL-3.0": ("3.0", ["gnu lesser general public license", "gnu lgpl", "lgpl"]),
    "LGPL-2.1": ("2.1", ["gnu lesser general public license", "gnu lgpl", "lgpl"]),
    "LGPL-2.0": ("2.0", ["gnu library general public license", "gnu lgpl", "lgpl"]),
    "LGPL": ("", ["gnu lesser general public license", "gnu lgpl", "lgpl"]),
    "AGPL-3.0": ("3.0", ["gnu affero general public license", "gnu agpl", "agpl"]),
    "GFDL-1.3": ("1.3", ["gnu free documentation license", "gfdl"]),
    "MPL-2.0": ("2.0", ["mozilla public license", "mpl"]),
    "MPL-1.1": ("1.1", ["mozilla public license", "mpl"]),
    "EPL-2.0": ("2.0", ["eclipse public license", "epl"]),
    "EPL-1.0": ("1.0", ["eclipse public license", "epl"]),
    "EUPL-1.2": ("1.2", ["european union public licence", "european union public license", "eupl"]),
    "CDDL-1.0": ("1.0", ["common development and distribution license", "cddl"]),
    "CPL-1.0": ("1.0", ["common public license", "cpl"]),
    "BSL-1.0": ("1.0", ["boost software license", "boost", "bsl"]),
    "Artistic-2.0": ("2.0", ["artistic license", "artistic"]),
    "OFL-1.1": ("1.1", ["sil open font license", "open font license", "ofl"]),
    "OSL-3.0": ("3.0", ["open software license", "osl"]),
    "MS-PL": ("", ["microsoft public license", "ms pl"]),
    "NCSA": ("", ["ncsa", "university of illinois ncsa open source license"]),
    "PostgreSQL": ("", ["postgresql"]),
    "PSF-2.0": ("2.0", ["python software foundation license", "psf license", "psf"]),
    "Zlib": ("", ["zlib", "zlib libpng"]),
    "Unlicense": ("", ["unlicense"]),
    "WTFPL": ("", ["wtfpl", "do what the fuck you want to public license"]),
    "CC-BY-NC-ND-4.0": ("4.0", ["cc by nc nd", "creative commons attribution noncommercial noderivatives"]),
    "CC-BY-NC-SA-4.0": ("4.0", ["cc by nc sa", "creative commons attribution noncommercial sharealike"]),
    "CC-BY-NC-4.0": ("4.0", ["cc by nc", "creative commons attribution noncommercial"]),
    "CC-BY-ND-4.0": ("4.0", ["cc by nd", "creative commons attribution noderivatives"]),
    "CC-BY-SA-4.0": ("4.0", ["cc by sa", "creative commons attribution sharealike"]),
    "CC-BY-SA-3.0": ("3.0", ["cc by sa", "creative commons attribution sharealike"]),
    "CC-BY-4.0": ("4.0", ["cc by", "creative commons attribution"]),
    "CC-BY-3.0": ("3.0", ["cc by", "creative commons attribution"]),
    "Public domain": ("1.0", ["cc0", "creative commons zero"]),
}

_FREE = "free software you can redistribute it and or modify it under the terms of the gnu {} public license"
_PUBLISHED = _FREE + " as published by the free software foundation {}version {}"
# Licence: sentences of its text or of its standard notice.
TEXTS = {
    "Apache-2.0": ["apache license version 2 0 january 2004", "you may not use this file except in compliance with the license"],
    "MIT": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions"
    ],
    "ISC": [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies",
        "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "0BSD": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"],
    "BSD": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"
    ],
    "BSD-3-Clause": [
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission"
    ],
    "GPL-3.0": ["gnu general public license version 3 29 june 2007"],
    "GPL-2.0": ["gnu general public license version 2 june 1991"],
    "GPL": [_FREE.format("general")],
    "LGPL-3.0": ["gnu lesser general public license version 3 29 june 2007"],
    "LGPL-2.1": ["gnu lesser general public license version 2 1 february 1999"],
    "AGPL-3.0": ["gnu affero general public license version 3 19 november 2007"],
    "MPL-2.0": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "BSL-1.0": ["boost software license version 1 0 august 17th 2003"],
    "OFL-1.1": ["sil open font license version 1 1 26 february 2007"],
    "PostgreSQL": [
        "permission to use copy modify and distribute this software and its documentation for any purpose without fee and "
        "without a written agreement is hereby granted provided that the above copyright notice and this paragraph and the "
        "following two paragraphs appear in all copies"
    ],
    "Zlib": [
        "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it "
        "and redistribute it freely subject to the following restrictions"
    ],
    "Unlicense": ["this is free and unencumbered software released into the public domain"],
    "WTFPL": ["you just do what the fuck you want to"],
    "Public domain": ["dedicated to the public domain under cc0 1 0", "released into the public domain", "this work is in the public domain"],
    "All rights reserved": ["all rights reserved"],
}
for _licence, _family, _version in [
    ("GPL-3.0", "general", "3"),
    ("GPL-2.0", "general", "2"),
    ("LGPL-3.0", "lesser general", "3"),
    ("LGPL-2.1", "lesser general", "2 1"),
    ("LGPL-2.0", "library general", "2"),
    ("AGPL-3.0", "affero general", "3"),
]:
    TEXTS.setdefault(_licence, []).extend(
        _PUBLISHED.format(_family, either, _version) + end for either in ("either ", "") for end in (" of the license", "")
    )

# Rules in order: the licence, and the sentence identifiers that must follow each other. A
# licence's name and text explain each other; the three-clause text begins like every BSD text.
RULES = [
    ("BSD-3-Clause", ["named BSD-3-Clause", "text BSD", "text BSD-3-Clause"]),
    ("BSD-3-Clause", ["text BSD", "text BSD-3-Clause"]),
    ("BSD-3-Clause", ["named BSD-3-Clause", "text BSD"]),
    ("BSD-2-Clause", ["named BSD-2-Clause", "text BSD"]),
    ("GPL-3.0", ["named GPL-3.0", "text GPL"]),
    ("GPL-2.0", ["named GPL-2.0", "text GPL"]),
]
RULES += [(name, [f"named {name}", f"text {name}"]) for name in NAMES if name in TEXTS]
RULES += [(name, [f"{kind} {name}"]) for name in [*NAMES, "All rights reserved"] for kind in ("text", "named") if name in (TEXTS if kind == "text" else NAMES)]

# Different words for the same statement, as (pattern, wording). What comes before a statement
# in its sentence, such as "this project is", becomes a part of its own.
_WORDINGS = [
    (
        " (?:licensed|released|distributed|published|available|provided|offered|covered) (?:to you )?under "
        "(?:the terms (?:and conditions )?of )?(?:the |an? )?",
        "\nlicensed under ",
    ),
    (" spdx license identifier ", "\nlicensed under "),
    (" free software you can ", "\nfree software you can "),
    (r"(?<=neither the name of )(?:[^ \n]+ ){1,12}?(?=nor the names of its contributors )", "the copyright holder "),
    (r" or (?:at your option )?(?:any )?later(?: versions?)?(?=\n)", ""),
]
_ENDING = r"(?: international| unported| public)*(?: licen[sc]e| the license| only)*"


def _named(version: str, names: list[str]) -> list[str]:
    """The ways to write a licence's names with its version: 2.0 is also 2, v2 and version 2."""
    if not version:
        return names
    numbers = {version.replace(".", " "), version.removesuffix(".0").replace(".", " ")}
    return [f"{name}{sign}{number}" for name in names for sign in (" version ", " v ", " v", "v", " ") for number in sorted(numbers)]


def known_sentences() -> dict[str, str]:
    """Identifier of every known sentence, by its wording without the ending."""
    known = {f"licensed under {name}": f"named {licence}" for licence, names in NAMES.items() for name in _named(*names)}
    known |= {sentence: f"text {licence}" for licence, sentences in TEXTS.items() for sentence in sentences}
    return {re.sub(f"{_ENDING}$", "", sentence): name for sentence, name in known.items()}


def _wrapped(pattern: str) -> str:
    """The pattern with a line break allowed for every space outside character classes."""
    return re.sub(r"(\[[^]]*\])| ", lambda found: found[1] or r"[ \n]", pattern)


def sentence_ids(text: Column) -> Column:
    """Identifiers of the licence sentences of a text, in order."""
    sentences = known_sentences()
    known = F.create_map(*(F.lit(part) for pair in sentences.items() for part in pair))
    # Stops and colons end a part only before white space, so versions stay whole.
    parts = F.lower(F.concat(F.lit("\n"), F.regexp_replace(text, r"[.!?:;]+(?=\s|$)", "\n"), F.lit("\n")))
    normalised = F.regexp_replace(F.regexp_replace(parts, r"[^a-z0-9\n]+", " "), r" ?\n[ \n]*", "\n")
    for pattern, wording in _WORDINGS:
        normalised = F.regexp_replace(normalised, _wrapped(pattern), wording)
    # A sentence may run over several parts: wrapped lines, or what follows "v." or a colon.
    under = "licensed under "
    longest_first = sorted(sentences, key=len, reverse=True)
    names = "|".join(sentence.removeprefix(under) for sentence in longest_first if sentence.startswith(under))
    others = "|".join(sentence for sentence in longest_first if not sentence.startswith(under))
    pattern = _wrapped(rf"(?<=\n)(?:{under}(?:{names})|{others}){_ENDING}(?=\n| see )")
    found = F.regexp_extract_all(normalised, F.lit(pattern), F.lit(0))
    ids = F.transform(found, lambda s: F.try_element_at(known, F.regexp_replace(F.translate(s, "\n", " "), f"{_ENDING}$", "")))
    return F.filter(ids, lambda i: i.isNotNull())


def apply_rules(ids: Column) -> Column:
    """Licences of a sequence of sentence identifiers, in the order of the rules."""
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(f"<{'><'.join(sequence)}>").alias("sequence")) for name, sequence in RULES))

    def apply(state: Column, rule: Column) -> Column:
        found = F.contains(state["rest"], rule["sequence"])
        return F.struct(
            F.when(found, F.replace(state["rest"], rule["sequence"], F.lit("|"))).otherwise(state["rest"]).alias("rest"),
            F.when(found, F.array_union(state["found"], F.array(rule["name"]))).otherwise(state["found"]).alias("found"),
        )

    joined = F.array_join(F.transform(ids, lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "")
    start = F.struct(joined.alias("rest"), F.array().cast("array<string>").alias("found"))
    return F.aggregate(rules, start, apply, lambda state: state["found"])


def recognise_licences(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, sentences (identifiers in order) and licences.

    `docs` needs doc_id and text; other columns are ignored. Texts that are null, empty or
    without a known sentence have empty lists. Each row is judged by itself.
    """
    found = docs.select("doc_id", F.coalesce(sentence_ids(F.col("text")), F.array().cast("array<string>")).alias("sentences"))
    none = F.array().cast("array<string>")
    return found.withColumn("licences", F.when(F.size("sentences") > 0, apply_rules(F.col("sentences"))).otherwise(none))
