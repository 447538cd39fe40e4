"""Licence scan by canonical digests.

Texts are reduced to a canonical form in which copies of one licence are equal
whatever their case, punctuation, line breaks, copyright lines and spelling.
The digest of that form is then looked up among those of known licences.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Full texts of short licences, by SPDX identifier.
LICENSE_TEXTS = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
        THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
        AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
        CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.""",
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
        ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
        DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
        PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
        WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "BSD-2-Clause": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met:
        1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
        following disclaimer.
        2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
        following disclaimer in the documentation and/or other materials provided with the distribution.
        THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
        WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
        PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
        DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
        PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
        CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
        OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
        DAMAGE.""",
}

# Full texts of longer licences, in files named by SPDX identifier. Many copies
# leave out the advice on how to apply the licence, which follows this line.
TEXTS_FOLDER = Path(__file__).with_name("license_texts")
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# How the licences are named in notices of one line, by SPDX identifier.
LICENSE_NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
# GNU licences are also identified by whether later versions may be chosen.
GNU_SUFFIXES = ["", "-only", "-or-later"]
NOTICE_SUBJECTS = ["", "This work is ", "This file is ", "This software is ", "This project is "]
NOTICE_VERBS = ["licensed under ", "released under ", "distributed under "]
NOTICE_ARTICLES = ["", "the ", "the terms of the "]

TITLE = r"\A\s*[^\n]{0,60}\blicen[cs]e\b[^\n\p{L}]*(?:\([^\n)]*\))?[^\n\p{L}]*\n(?=\s*\S)"
COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n(©]*(?:copyright[\s:]*(?:\(c\)|©|[<\[{]|\d{4})|\(c\)|©)[^\n]*$"


def known_licenses() -> dict[str, list[str]]:
    """Full texts and one-line notices by licence."""
    known = {license_id: [text] for license_id, text in LICENSE_TEXTS.items()}
    for file in TEXTS_FOLDER.glob("*.txt"):
        text = file.read_text("utf-8")
        terms, end, _ = text.partition(END_OF_TERMS)
        known[file.stem] = [text, terms + end]
    for license_id, names in LICENSE_NAMES.items():
        notices = map("".join, product(NOTICE_SUBJECTS, NOTICE_VERBS, NOTICE_ARTICLES, names))
        suffixes = GNU_SUFFIXES if "GPL" in license_id else [""]
        identifiers = [f"SPDX-License-Identifier: {license_id}{suffix}" for suffix in suffixes]
        known.setdefault(license_id, []).extend([*notices, *identifiers])
    return known


def canonical_text(text: Column) -> Column:
    """The letters and digits of a text without its title, its copyright lines and differences of spelling.

    Spellings such as licence and license or authorise and authorize become
    equal by writing c and z as s. Null stays null; nothing left gives "".
    """
    body = F.regexp_replace(F.regexp_replace(F.lower(text), TITLE, ""), COPYRIGHT_LINE, "")
    letters = F.translate(F.regexp_replace(body, r"[^\p{L}\p{N}]+", ""), "cz", "ss")
    for spelling, same in [
        ("allrightsreserved", ""),
        ("sopyrightholder", "sopyrightowner"),
        ("https", "http"),
        ("gement", "gment"),
        ("our", "or"),
    ]:
        letters = F.replace(letters, F.lit(spelling), F.lit(same))
    return letters


def scan_licenses(
    docs: DataFrame,
    known: Mapping[str, Sequence[str]] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every licence found in ``docs``: the id column, ``line_no`` and ``license``.

    A text that is a known licence as a whole has ``line_no`` null. Single
    lines that are known notices have their number, from 1. A text of one line
    counts as a whole only. Null, empty and other texts give no rows; repeated
    rows give repeated results, and null ids are kept. Other columns of
    ``docs`` don't matter. ``known`` holds the texts of each licence (default:
    ``known_licenses()``). As an argument in the caller's memory it is small
    enough to be sent to every task, so that the documents are never shuffled.
    """
    texts = known_licenses() if known is None else known
    digests = (
        docs.sparkSession.createDataFrame(
            [(license_id, text) for license_id, versions in texts.items() for text in versions],
            "license string, known_text string",
        )
        .select("license", canonical_text(F.col("known_text")).alias("known_text"))
        .where("known_text != ''")
        .groupBy(F.sha2("known_text", 256).alias("digest"))
        .agg(F.min("license").alias("license"))
    )
    text = F.col(f"`{text_column}`")
    lines = F.split(text, "\n")
    whole = F.array(F.struct(F.lit(None).cast("int").alias("line_no"), text.alias("content")))
    numbered = F.transform(lines, lambda line, i: F.struct((i + 1).alias("line_no"), line.alias("content")))
    parts = docs.select(
        F.col(f"`{id_column}`").alias("id"),
        F.explode(F.when(F.size(lines) > 1, F.concat(whole, numbered)).otherwise(whole)).alias("part"),
    ).select("id", "part.line_no", F.sha2(canonical_text(F.col("part.content")), 256).alias("digest"))
    return parts.join(F.broadcast(digests), "digest").select(F.col("id").alias(id_column), "line_no", "license")
