"""Find licence notices and texts in documents by comparing word windows with templates.

Text is reduced to lower-case words, across line breaks, and a template to its
set of word pairs. A window of a text matches when the Dice coefficient of the
two sets reaches the threshold. It can only do so when the sizes are close and
most of the template's pairs are there, so only places where a template's pairs
lie close together are looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oncosieve.llm.common import ascii_lower, read_table, row_key, stored
from oncosieve.session import sized_broadcast

THRESHOLD = 0.8

# Usual short notices of common licences, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
                   "in compliance with the License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE "
                     "file."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                     "License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
                     "License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("ISC", "Licensed under the ISC License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""
_GNU_TITLE = """GNU {name} Version {version}, {date} Copyright (C) {years} Free Software Foundation, Inc. Everyone is
permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."""
_GNU = [("GPL-2.0", "General Public License", "2", "June 1991", "1989, 1991"),
        ("GPL-3.0", "General Public License", "3", "29 June 2007", "2007"),
        ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999", "1991, 1999"),
        ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007", "2007"),
        ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007", "2007")]

# Full texts of short licences, file headers, and the titles that the texts of long licences begin with.
TEXTS = [
    ("MIT", _MIT_GRANT),
    ("MIT", _MIT_GRANT + """ The above copyright notice and this permission notice shall be included in all copies or
     substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
     IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
     NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
     LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
     SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
     hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
     SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
     IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
     INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
     IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
     PERFORMANCE OF THIS SOFTWARE."""),
    ("BSD-2-Clause", _BSD_TERMS),
    ("BSD-2-Clause", f"{_BSD_TERMS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_TERMS} {_BSD_NAMES}"),
    ("BSD-3-Clause", f"{_BSD_TERMS} {_BSD_NAMES} {_BSD_DISCLAIMER}"),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
     compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
     Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
     on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
     the specific language governing permissions and limitations under the License."""),
    ("Apache-2.0", """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR
     USE, REPRODUCTION, AND DISTRIBUTION"""),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
     MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy,
     modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
     binary, for any purpose, commercial or non-commercial, and by any means."""),
    *((license, text.format(name=name, version=version, date=date, years=years))
      for license, name, version, date, years in _GNU for text in (_GNU_HEADER, _GNU_TITLE)),
]

_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
KEY = ["key_id", "key_hash"]


def _words(text: Column) -> Column:
    return F.filter(F.split(ascii_lower(text), _BREAKS), lambda w: w != "")


def _pairs(words: Column) -> Column:
    """Hashes of the distinct pairs of neighbouring words."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.array_distinct(F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda a, b: F.xxhash64(a, b)))


def _known_places(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each document and each of ``pairs`` in it: ``places``, each with the one ``before`` it."""
    # A break at the start of a text leaves an empty first word; it is in no pair that a template has.
    words = docs.select(*row_key(docs), F.split(ascii_lower(F.col("text")), _BREAKS).alias("words"))
    every = words.select(*KEY, F.posexplode(F.arrays_zip(
        F.col("words").alias("one"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("next"))).alias(
        "at", "two")).select(*KEY, "at", F.xxhash64("two.one", "two.next").alias("pair"))
    places = every.join(F.broadcast(pairs), "pair").repartition(*KEY).groupBy(*KEY, "pair").agg(
        F.sort_array(F.collect_set("at")).alias("at"))
    return places.select(*KEY, "pair", F.transform("at", lambda at, i: F.struct(
        at.alias("at"), F.coalesce(F.get("at", i - 1), F.lit(-1)).alias("before"))).alias("places"))


def _best_window(first: Column, places: Column, i: Column, threshold: float) -> Column:
    """The most similar window that begins at ``first``, entry ``i`` of the ``places`` of a template's pairs."""
    size = F.col("n_known")
    reach = F.floor(size * ((2 - threshold) / threshold) + 1e-9).cast("int")

    def longer(best: Column, place: Column) -> Column:
        new = place["before"] < first["at"]
        common = best["common"] + F.when(new, 1).otherwise(0)
        again = best["again"] + F.when(new, 0).otherwise(1)
        dice = 2 * common / (place["at"] - first["at"] + 1 - again + size)
        better = dice > best["dice"]
        return F.struct(common.alias("common"), again.alias("again"), F.when(better, dice).otherwise(best["dice"]).alias(
            "dice"), F.when(better, place["at"]).otherwise(best["last"]).alias("last"),
            F.when(better, common).otherwise(best["shared"]).alias("shared"))

    none = F.struct(F.lit(0).alias("common"), F.lit(0).alias("again"), F.lit(0.0).alias("dice"),
                    first["at"].alias("last"), F.lit(0).alias("shared"))
    # Repeated pairs take room in a window, but not in its set.
    near = F.filter(F.slice(places, i + 1, 2 * reach), lambda p: p["at"] < first["at"] + 2 * reach)
    return F.aggregate(near, none, longer, lambda best: F.struct(
        (-best["dice"] * best["shared"]).alias("less"), F.col("license").alias("license"), first["at"].alias("first"),
        best["last"].alias("last"), best["dice"].alias("dice")))


def _apart(windows: Column) -> Column:
    """Windows in order, without those that overlap an earlier one."""
    return F.aggregate(windows, F.slice(windows, 1, 0), lambda kept, w: F.when(
        F.exists(kept, lambda k: (k["first"] <= w["last"]) & (w["first"] <= k["last"])), kept).otherwise(
        F.array_append(kept, w)))


def license_notices(docs: DataFrame, templates: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Windows of ``docs`` that match a template: key columns, doc_id, line, license, dice.

    ``line`` is where the window begins; it may run over several lines, or be
    a part of one. ``templates(license, notice)`` is a short list that fits in
    memory many times over; it is checked. Of windows that overlap, the one
    that shares most with its template is named, the first by name on ties. In
    a window, a repeated pair counts once if the template has it.
    """
    known = templates.select("license", _pairs(_words(F.col("notice"))).alias("known")).where(F.size("known") > 0)
    if known.limit(100_001).count() > 100_000:
        raise ValueError("more than 100,000 licence templates")
    members = known.select("license", F.xxhash64("license", "known").alias("template"), F.size("known").alias("n_known"),
                           F.explode("known").alias("pair")).distinct()
    places = _known_places(docs, members.select("pair").distinct())
    # Dice is at most 2 * shared / (shared + known).
    least = F.ceil(F.col("n_known") * (threshold / (2 - threshold)) - 1e-9).cast("int")
    enough = places.join(F.broadcast(members), "pair").groupBy(*KEY, "license", "template", "n_known").agg(
        F.count("*").alias("n"), F.collect_list("places").alias("places")).where(F.col("n") >= least).withColumn(
        "places", F.sort_array(F.flatten("places")))
    reach = 2 * F.floor(F.col("n_known") * ((2 - threshold) / threshold) + 1e-9)
    begins = F.transform("places", lambda p, i: F.when(
        F.get("places", i + least - 1)["at"] < p["at"] + reach, _best_window(p, F.col("places"), i, threshold)))
    windows = enough.select(*KEY, F.filter(begins, lambda w: w["dice"] >= threshold - 1e-12).alias("windows"))
    found = stored(windows.where(F.size("windows") > 0).groupBy(*KEY).agg(
        _apart(F.sort_array(F.flatten(F.collect_list("windows")))).alias("windows")), "license-windows")

    texts = docs.select(*row_key(docs), "doc_id", "text").join(sized_broadcast(found), KEY)
    # The line of every word, after an empty first one if the text begins with a break.
    lines = F.flatten(F.transform(F.split("text", "\n"), lambda line, i: F.array_repeat(i, F.size(_words(line)))))
    lines = F.when(ascii_lower(F.left("text", F.lit(1))).rlike(_BREAKS), F.concat(F.array(F.lit(0)), lines)).otherwise(lines)
    return (texts.select(*KEY, "doc_id", lines.alias("lines"), "windows").dropDuplicates(KEY)
            .select(*KEY, "doc_id", "lines", F.explode("windows").alias("w"))
            .select(*KEY, "doc_id", F.get("lines", F.col("w.first")).alias("line"), "w.license", "w.dice"))


def default_templates(spark: SparkSession) -> DataFrame:
    return spark.sql("SELECT inline(array({})) AS (license, notice)".format(
        ", ".join(f"struct('{name}', '{notice}')" for name, notice in NOTICES + TEXTS)))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice or text in the documents, with the line it begins in and its similarity."""
    return license_notices(read_table(spark, folder, "documents"), default_templates(spark)).drop(*KEY)
