"""Recognise licences by the digest of their whole canonical text.

Texts are brought to one form (lower case, no punctuation, no copyright
lines, one spelling of words that licences spell differently) and hashed.
A document's whole text and each of its lines are then looked up among the
digests of known licence texts and notices with one join.
"""

from __future__ import annotations

import re
from importlib.resources import files
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that mean the same in a licence, after hyphens are gone.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "cancelled": "canceled", "catalogue": "catalog",
    "centre": "center", "favour": "favor", "favourite": "favorite", "fulfil": "fulfill", "fulfilment": "fulfillment",
    "judgement": "judgment", "labour": "labor", "merchantibility": "merchantability", "organisation": "organization",
    "organised": "organized", "owner": "holder", "owners": "holders", "practise": "practice", "programme": "program",
    "realise": "realize", "recognise": "recognize", "wilful": "willful", "v2": "version 2", "v3": "version 3",
}

# Names by which notices refer to a licence.
NAMES = {
    "MIT": ("the MIT License", "MIT", "the MIT License (MIT)"),
    "Apache-2.0": ("the Apache License, Version 2.0", "Apache License 2.0", "the Apache License 2.0", "Apache-2.0"),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GNU GPL v2", "GPL-2.0"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GNU GPL v3", "GPL-3.0"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the GNU LGPL v3", "LGPL-3.0"),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the GNU AGPL v3", "AGPL-3.0"),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0", "the Mozilla Public License 2.0", "MPL-2.0"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the Simplified BSD License", "BSD-2-Clause"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the New BSD License", "BSD-3-Clause"),
    "CC0-1.0": ("CC0 1.0", "CC0", "the Creative Commons Zero 1.0 License"),
    "CC-BY-4.0": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License"),
}
OPENINGS = ("Licensed under", "Released under", "Distributed under", "Available under", "This work is licensed under",
            "This software is licensed under", "This software is released under", "This project is licensed under",
            "SPDX-License-Identifier:")

# Whole texts of short licences; longer ones are files in the folder licenses, named by licence.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.""",
}

# Titles that files put above texts that have none of their own.
HEADINGS = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License", "BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License", "BSD License"),
}
# What follows a copyright notice in licence files, where no line end tells how far the holder's name goes.
AFTER_NOTICES = ("All rights reserved", "Permission is hereby granted", "Permission to use", "Redistribution and use", "Licensed under",
                 "Released under", "Everyone is permitted", "This program", "Gnomovision comes", "51 Franklin Street")
_NOTICE = (r"(?i)(copyright\s*(\(c\)|©|:|\d{4}|[\[{<]yyyy)|©|\(c\)\s*\d{4})[^\n]*?(?=\n|\z|\b(" + "|".join(AFTER_NOTICES) + r")\b)")
_TERMS_END = "END OF TERMS AND CONDITIONS"


def usual_forms(name: str, text: str) -> set[str]:
    """A licence text as files have it: with or without a title, numbers, reserved rights and advice on its use."""
    forms = {text}
    if _TERMS_END in text:
        terms = text[:text.index(_TERMS_END)]
        forms |= {terms, terms + _TERMS_END}
    if name.startswith("BSD"):
        forms |= {re.sub(r"(?m)^\s*\d\.", "", form) for form in forms}
        forms |= {f"All rights reserved.\n{form}" for form in forms}
    forms |= {form.replace("http://", "https://") for form in forms} | {form.replace("https://", "http://") for form in forms}
    return forms | {f"{heading}\n{form}" for heading in HEADINGS.get(name, ()) for form in forms}


def license_texts() -> dict[str, str]:
    """Whole texts by licence."""
    stored = (entry for entry in files("ledgerlake.llm").joinpath("licenses").iterdir() if entry.name.endswith(".txt"))
    return TEXTS | {entry.name.removesuffix(".txt"): entry.read_text("utf-8") for entry in stored}


def canonical(text: Column) -> Column:
    """One form for all spellings and line breaks of a licence text, without its copyright notices."""
    text = F.regexp_replace(text, _NOTICE, " ")
    text = F.regexp_replace(F.regexp_replace(F.lower(text), r"[-'’]", ""), r"[^\p{L}\p{N}]+", " ")
    respelt = text
    for spelling, usual in SPELLINGS.items():
        respelt = F.regexp_replace(respelt, rf"\b{spelling}\b", usual)
    return F.trim(F.when(text.rlike(rf"\b({'|'.join(SPELLINGS)})\b"), respelt).otherwise(text))


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """`(license, text)` of the built-in licence texts and notices."""
    notices = [(name, f"{opening} {called}") for name, calls in NAMES.items()
               for opening, called in product(OPENINGS, calls)]
    whole = [(name, form) for name, text in license_texts().items() for form in sorted(usual_forms(name, text))]
    return spark.createDataFrame([*whole, *notices], "license string, text string")


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """`(doc_id, text_license, notices)` for every doc_id of `docs`.

    `text_license` is the licence that the whole text is, `notices` are those
    that single lines name, in order; null and empty if there is none, as for
    null and blank texts. Rows that share a doc_id, or have none, become one
    row with all their licences. Of several licences with one canonical text
    the first by name counts. `known` holds `(license, text)` rows.
    """
    digests = (known.select("license", digest(F.col("text")).alias("digest")).where("license is not null")
               .groupBy("digest").agg(F.min("license").alias("license")))
    units = docs.select("doc_id", F.posexplode_outer(
        F.concat(F.array("text"), F.split("text", "\n"))).alias("line", "unit"))
    found = units.select("doc_id", "line", digest(F.col("unit")).alias("digest")).join(digests, "digest", "left")
    return found.groupBy("doc_id").agg(
        F.min(F.when(F.col("line") == 0, F.col("license"))).alias("text_license"),
        F.sort_array(F.collect_set(F.when(F.col("line") > 0, F.col("license")))).alias("notices"))
