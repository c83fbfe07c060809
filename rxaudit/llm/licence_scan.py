"""Licence texts and notices, by Dice coefficient over word bigrams.

A document is compared with full licence texts, and each line with short notices,
both as a whole and in windows of as many words as the template has, so that a
licence inside a longer file and a notice inside a longer line are found too.  Text
is normalised to lower-case words first.  A window reaches a coefficient of s only
if the text around it has s / (2 - s) of the template's bigrams, so most templates
are ruled out before any window is cut.

The templates are constants of the plan.  Every document is judged in its own row
by built-in functions: nothing is shuffled or broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_DICE = 0.8
WINDOW_SHIFTS = 20  # windows that start within the length of a template
LONG_TEMPLATE = 400  # bigrams from which a template is held only against long texts

# Short statements that a text is under a licence, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0-only": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0-only": "Licensed under the GNU Lesser General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD-3-Clause": "Licensed under the 3-clause BSD License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0 Universal.",
}

# Full licence texts, without the copyright line; the long ones are in files.
LICENCES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR
ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED
AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
}


LICENCES["BSD-3-Clause"] = LICENCES["BSD-2-Clause"].replace(
    "THIS SOFTWARE IS",
    """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission. THIS SOFTWARE IS""",
)
LICENCES |= {
    file.name.removesuffix(".txt"): file.read_text("utf-8")
    for file in sorted(resources.files("rxaudit.llm").joinpath("licences").iterdir(), key=lambda f: f.name)
}


def template_words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def template_bigrams(text: str) -> list[str]:
    """Distinct word bigrams of a template, in order."""
    words = template_words(text)
    return list(dict.fromkeys(map(" ".join, zip(words, words[1:]))))


def _constant(grams: list[str]) -> Column:
    """The bigrams as one constant array."""
    return F.split(F.lit("|".join(grams)), r"\|")


def split_words(text: Column) -> Column:
    """Lower-cased words; ASCII letters change case only."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.array_remove(F.split(F.translate(text, upper, upper.lower()), r"[^\p{L}\p{N}]+"), "")


def bigrams(words: Column) -> Column:
    """Distinct bigrams of an array of words; null if there are none."""
    return F.when(
        F.size(words) > 1,
        F.array_distinct(F.zip_with(
            F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1), lambda a, b: F.concat_ws(" ", a, b)
        )),
    )


def holds(common: Column, template: str, least: float) -> Column:
    """Whether ``common`` has enough of the template's bigrams for some window to match."""
    grams = template_bigrams(template)
    needed = len(grams) * least / (2 - least) - 1e-9
    return F.when(F.size(common) >= needed, F.size(F.array_intersect(common, _constant(grams))) >= needed).otherwise(False)


def nearest_window(words: Column, own: Column, template: str) -> Column:
    """Highest coefficient of the template with the text and its windows.

    ``own`` has the bigrams of ``words``.
    """
    grams, length = template_bigrams(template), len(template_words(template))
    step = max(1, length // WINDOW_SHIFTS)
    dice = lambda part: 2 * F.size(F.array_intersect(part, _constant(grams))) / (F.size(part) + len(grams))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - length + step), F.lit(step))
    windows = F.transform(starts, lambda at: F.slice(words, at, length))
    return F.greatest(dice(own), F.array_max(F.transform(F.transform(windows, bigrams), dice)))


def best_match(words: Column, own: Column, common: Mapping[str, Column], templates: Mapping[str, str], least: float) -> Column:
    """(dice, licence) of the template nearest to the text or a window of it, or null.

    ``common`` has, by template, those bigrams of the text that may be in the template.
    """
    scores = [
        F.struct(F.when(holds(common[name], text, least), nearest_window(words, own, text)).alias("dice"), F.lit(name).alias("licence"))
        for name, text in templates.items()
    ]
    return F.array_max(F.filter(F.array(*scores), lambda s: s["dice"] >= least))


def scan_licences(
    docs: DataFrame,
    text: str = "text",
    notices: Mapping[str, str] = NOTICES,
    licences: Mapping[str, str] = LICENCES,
    least: float = LEAST_DICE,
) -> DataFrame:
    """Add ``licence`` and ``notices`` to every document.

    ``licence`` is (dice, licence) of the full text that the document matches or
    holds, or null.  ``notices`` lists (line, dice, licence) of every line that
    matches or holds a notice, lines counted from 1; it is empty for a null text.
    Of several in one document or line the nearest is given; at equal coefficient
    the name that sorts last wins.  Columns of these names are replaced.
    """
    sizes = {name: len(template_bigrams(t)) for name, t in licences.items()}
    long = {name: t for name, t in licences.items() if sizes[name] >= LONG_TEMPLATE}
    short = [*notices.values(), *(t for name, t in licences.items() if name not in long)]
    union = lambda templates: _constant(list(dict.fromkeys(g for t in templates for g in template_bigrams(t))))
    least_long = min((sizes[name] for name in long), default=0) * least / (2 - least) - 1e-9
    in_long = F.when(F.size("grams") >= least_long, F.array_intersect("grams", union(long.values()))) if long else F.lit(None).cast("array<string>")
    whole = F.coalesce(F.col("row")[text], F.lit(""))
    units = (
        docs.select(F.struct("*").alias("row"))
        .select("row", split_words(whole).alias("words"))
        .select("row", "words", bigrams(F.col("words")).alias("grams"))
        .select("row", "words", "grams", F.array_intersect("grams", union(short)).alias("in_short"), in_long.alias("in_long"))
    )
    noticed = F.lit(False)
    for notice in notices.values():
        noticed = noticed | holds(F.col("in_short"), notice, least)
    lines = F.transform(F.split(whole, "\n"), lambda l, i: F.struct((i + 1).alias("line"), split_words(l).alias("words")))
    lines = F.transform(lines, lambda l: F.struct(l["line"].alias("line"), l["words"].alias("words"), bigrams(l["words"]).alias("grams")))
    found = F.transform(
        F.filter(lines, lambda l: l["grams"].isNotNull()),
        lambda l: F.struct(
            l["line"].alias("line"),
            best_match(l["words"], l["grams"], dict.fromkeys(notices, l["grams"]), notices, least).alias("m"),
        ),
    )
    matches = F.transform(
        F.filter(found, lambda l: l["m"].isNotNull()),
        lambda l: F.struct(l["line"].alias("line"), l["m"]["dice"].alias("dice"), l["m"]["licence"].alias("licence")),
    )
    common = {name: F.col("in_long" if name in long else "in_short") for name in licences}
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("licence", "notices") or c == text]
    return units.select(
        *kept,
        best_match(F.col("words"), F.col("grams"), common, licences, least).alias("licence"),
        F.when(noticed, matches).otherwise(F.array().cast("array<struct<line:int,dice:double,licence:string>>")).alias("notices"),
    )


def document_licences(spark, data_dir: str) -> DataFrame:
    """Licence and notices of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return scan_licences(docs).select("doc_id", "licence", "notices")
