"""Licence scan: text compared to licence templates by the Dice coefficient of their word bigrams.

Each line of a text is compared, because notices stand between other lines, and so is each run of
lines without an empty one, because longer terms are wrapped. Two sets of bigrams can only be alike
if their sizes are, so most templates are ruled out by size before any bigrams are compared.

The templates are part of the query itself, so a scan needs no join and no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.quality import let



def gnu_notice(name: str, version: str) -> list[str]:
    """The notice of a GNU licence: its first paragraph, which names the version, and both paragraphs."""
    grant = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by"
        f" the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    )
    rest = (
        " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of"
        f" MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."
    )
    return [grant, grant + rest]


#: Licence notices as projects write them, by SPDX identifier. Of terms in several paragraphs, the one that grants
#: the rights is a form of its own, because empty lines may part it from the others.
TEMPLATES: Mapping[str, Sequence[str]] = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
        " You may obtain a copy of the License at",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
        " You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in"
        ' writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,'
        " either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the'
        ' "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,'
        " distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to"
        " the following conditions:",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the'
        ' "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,'
        " distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to"
        " the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions"
        ' of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE'
        " WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS"
        " BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN"
        " CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        *gnu_notice("GNU General Public License", "3"),
    ],
    "GPL-2.0": gnu_notice("GNU General Public License", "2"),
    "LGPL-3.0": gnu_notice("GNU Lesser General Public License", "3"),
    "LGPL-2.1": gnu_notice("GNU Lesser General Public License", "2.1"),
    "AGPL-3.0": gnu_notice("GNU Affero General Public License", "3"),
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this"
        " file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
}

#: Bigram sets at least this alike are the same licence.
ALIKE = 0.8


def template_bigrams(text: str) -> list[str]:
    """The bigrams of a template, normalised as `bigrams` does."""
    words = re.findall(r"[^\W_]+", text.lower())
    return list(dict.fromkeys(map(" ".join, zip(words, words[1:]))))


def bigrams(text: Column) -> Column:
    """The distinct pairs of neighbouring words, in lower case and without punctuation."""
    plain = F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    pairs = lambda words: F.array_distinct(F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b)))
    return let(F.split(plain, " "), pairs)


def find_licences(documents: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, alike: float = ALIKE, text: str = "text") -> DataFrame:
    """One row for each passage of a document that states a licence.

    Keeps the other columns of `documents` and adds `passage`, `licence` and `dice`, the coefficient
    of the best template; columns so named are replaced. Null and empty texts have no passage. The
    same passage twice in one text gives one row.
    """
    known = [(name, template_bigrams(form)) for name, forms in templates.items() for form in forms]
    known = [(name, pairs) for name, pairs in known if pairs]
    if not known:
        raise ValueError("no template has two words")
    sizes = F.array(*[F.struct(F.lit(name).alias("licence"), F.array(*map(F.lit, pairs)).alias("pairs"), F.lit(len(pairs)).alias("size")) for name, pairs in known])

    def best(pairs: Column) -> Column:
        size = F.size(pairs)
        # 2 |A and B| / (|A| + |B|) is at most twice the smaller size over the sum.
        possible = F.filter(sizes, lambda t: 2 * F.least(t.size, size) >= alike * (t.size + size))
        scored = F.transform(possible, lambda t: F.struct((2 * F.size(F.array_intersect(t.pairs, pairs)) / (t.size + size)).alias("dice"), t.licence.alias("licence")))
        return F.array_max(scored)

    whole = F.col(text)
    passages = F.array_distinct(F.concat(F.split(whole, "\n"), F.split(whole, r"\n\s*\n")))
    rows = documents.drop("passage", "licence", "dice").withColumn("passage", F.explode(passages))
    found = rows.withColumn("_best", let(bigrams(F.col("passage")), best)).where(F.col("_best.dice") >= alike)
    return found.withColumns({"licence": F.col("_best.licence"), "dice": F.col("_best.dice")}).drop("_best")


def licence_passages(documents: DataFrame) -> DataFrame:
    """Every passage of a document that states a licence, with the licence and how alike they are."""
    return find_licences(documents.select("doc_id", "text")).select("doc_id", "licence", "dice", "passage")
