"""Finding licence texts by diagonal voting.

Every run of four words of every document is joined by its hash to the places
where a licence template has the same run.  Matches of one copy lie on one
diagonal: place in the document minus place in the template.  Counting matches by
diagonal, and merging neighbouring diagonals where a few words were added or
left out, gives the spans to verify.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RUN = 4
NEAR_DIAGONALS = 3  # words added or left out between two matches of one copy
LEAST_SCORE = 0.6  # share of a template's runs that a copy must hold

# Phrases that name a licence, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Creative Commons licences by their short names, with the long names of their terms.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = {"4.0": "International", "3.0": "Unported"}
# First words of the identifiers in "SPDX-License-Identifier" lines.
SPDX_NAMES = ("MIT", "Apache", "GPL", "LGPL", "AGPL", "BSD", "ISC", "MPL", "EPL", "BSL", "Zlib", "Unlicense", "CC0", "CC", "0BSD")

# Notices by which texts are put under a licence and paragraphs of the licences
# themselves, each with its label.  Where licences share their wording, the
# template is the part that tells them apart.
TEMPLATES = {
    "mit-notice": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files, to deal in the software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the software""",
    "mit-condition": """The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software""",
    "mit-warranty": """The software is provided "as is", without warranty of any kind, express or implied, including but
        not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no
        event shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an
        action of contract, tort or otherwise, arising from, out of or in connection with the software or the use or
        other dealings in the software""",
    "mit-release": "Released under the MIT License",
    "apache-2.0-notice": "Licensed under the Apache License, Version 2.0",
    "apache-2.0-warranty": """Unless required by applicable law or agreed to in writing, software distributed under the
        License is distributed on an "as is" basis, without warranties or conditions of any kind, either express or
        implied""",
    "apache-2.0-grant": """Subject to the terms and conditions of this License, each Contributor hereby grants to You a
        perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare
        Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work""",
    "gpl-3.0-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-notice": "terms of the GNU General Public License",
    "lgpl-notice": "terms of the GNU Lesser General Public License",
    "agpl-notice": "terms of the GNU Affero General Public License",
    "gnu-warranty": """distributed in the hope that it will be useful, but without any warranty; without even the implied
        warranty of merchantability or fitness for a particular purpose""",
    "gnu-text": """Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it
        is not allowed""",
    "bsd-notice": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met""",
    "bsd-source-clause": "Redistributions of source code must retain the above copyright notice",
    "bsd-binary-clause": """Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution""",
    "bsd-names-clause": """may be used to endorse or promote products derived from this software without specific prior
        written permission""",
    "bsd-warranty": """This software is provided by the copyright holders and contributors "as is" and any express or
        implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
        particular purpose are disclaimed""",
    "isc-notice": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all copies""",
    "isc-warranty": """The software is provided "as is" and the author disclaims all warranties with regard to this
        software including all implied warranties of merchantability and fitness""",
    "mpl-2.0-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "epl-notice": "made available under the terms of the Eclipse Public License",
    "bsl-1.0-notice": """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
        software and accompanying documentation covered by this license""",
    "zlib-notice": """Permission is granted to anyone to use this software for any purpose, including commercial
        applications, and to alter it and redistribute it freely, subject to the following restrictions""",
    "unlicense-notice": "This is free and unencumbered software released into the public domain",
    "unlicense-grant": """Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
        source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means""",
    "cc0-notice": "has waived all copyright and related or neighboring rights to",
}
for _version, _scope in CREATIVE_COMMONS_VERSIONS.items():
    for _short, _terms in CREATIVE_COMMONS.items():
        TEMPLATES[f"cc-{_short.lower()}-{_version}-notice"] = f"CC {_short} {_version}"
        TEMPLATES[f"cc-{_short.lower()}-{_version}-name"] = f"Creative Commons {_terms} {_version} {_scope} License"
TEMPLATES |= {f"{name.lower()}-spdx": f"SPDX-License-Identifier: {name}" for name in SPDX_NAMES}


def words_of(text: Column) -> Column:
    """Lower-cased words: runs of letters, digits and characters beyond ASCII."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lower, SEPARATORS), lambda word: word != "")


def run_hashes(words: Column) -> Column:
    """A hash of the ``RUN`` words from each place on; empty for shorter texts."""
    starts = F.sequence(F.lit(1), F.size(words) - (RUN - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k - 1) for k in range(RUN)]))
    return F.when(F.size(words) >= RUN, hashes).otherwise(F.array().cast("array<bigint>"))


def template_runs(spark: SparkSession, templates: Mapping[str, str]) -> DataFrame:
    """``hash, template, template_place, template_runs``: every run of every template."""
    rows = spark.createDataFrame(list(templates.items()), "template string, text string")
    hashes = rows.select("template", run_hashes(words_of(F.col("text"))).alias("hashes"))
    return hashes.select(
        "template", F.size("hashes").alias("template_runs"), F.posexplode("hashes").alias("template_place", "hash")
    )


def phrase_places(words: Column, phrase: str) -> Column:
    """Places, from 0, at which the phrase's words stand one after another."""
    first, *rest = phrase.split()

    def here(word: Column, i: Column) -> Column:
        found = word == first
        for k, other in enumerate(rest, 1):
            found = found & F.coalesce(F.get(words, i + k) == other, F.lit(False))
        return found

    places = F.transform(words, lambda word, i: F.when(here(word, i), i))
    return F.filter(places, lambda i: i.isNotNull())


def voted_spans(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """Copies of templates: ``row_key, template, first_word, last_word, score``.

    ``docs`` has ``row_key`` and ``words``.  The templates are a parameter, so
    their runs are small enough to be sent to every task; only matching runs are
    shuffled.  A copy is kept if at least ``LEAST_SCORE`` of the template's
    runs are in it, each counted once.
    """
    runs = docs.select("row_key", F.posexplode(run_hashes(F.col("words"))).alias("place", "hash"))
    hits = runs.join(F.broadcast(template_runs(docs.sparkSession, templates)), "hash")
    diagonals = (
        hits.groupBy("row_key", "template", "template_runs", (F.col("place") - F.col("template_place")).alias("diagonal"))
        .agg(
            F.collect_set("template_place").alias("places"),
            F.min("place").alias("first_word"),
            (F.max("place") + RUN - 1).alias("last_word"),
        )
    )
    order = Window.partitionBy("row_key", "template").orderBy("diagonal")
    starts = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > NEAR_DIAGONALS, F.lit(True))
    merged = diagonals.withColumn("starts", starts.cast("int")).withColumn("copy", F.sum("starts").over(order))
    return (
        merged.groupBy("row_key", "template", "template_runs", "copy")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"),
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
        )
        .withColumn("score", F.col("found") / F.col("template_runs"))
        .filter(F.col("score") >= LEAST_SCORE)
        .select("row_key", "template", "first_word", "last_word", "score")
    )


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """Licences named or quoted in each text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, repeated
    rows are scanned each, a null text counts as empty.  ``n_base`` counts the
    places of naming phrases, ``first_word`` and ``last_word`` are the first and
    last such place.  ``spans`` holds the verified copies of templates, and
    ``score`` is the best of them, or 1 where a phrase names a licence.
    """
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_key"), words_of(F.col("text")).alias("words"))
    places = F.array(*[F.struct(phrase_places(F.col("words"), p).alias("at"), F.lit(label).alias("label")) for p, label in phrases.items()])
    named = keyed.select("row_key", F.size("words").cast("long").alias("n_words"), places.alias("named")).select(
        "row_key",
        "n_words",
        F.flatten(F.transform("named", lambda n: n["at"])).alias("at"),
        F.transform(F.filter("named", lambda n: F.size(n["at"]) > 0), lambda n: n["label"]).alias("base_labels"),
    )
    copies = (
        voted_spans(keyed, templates)
        .groupBy("row_key")
        .agg(
            F.array_sort(F.collect_set(F.struct("first_word", "last_word", "template", "score"))).alias("spans"),
            F.max("score").alias("best"),
        )
    )
    found = named.join(copies.withColumnRenamed("row_key", "copy_key"), F.col("row_key").eqNullSafe(F.col("copy_key")), "left")
    labels = F.concat("base_labels", F.coalesce(F.transform("spans", lambda s: s["template"]), F.array().cast("array<string>")))
    return found.select(
        "row_key.doc_id",
        "n_words",
        F.size("at").cast("long").alias("n_base"),
        F.array_min("at").cast("long").alias("first_word"),
        F.array_max("at").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base_labels")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("labels"),
        F.when(F.size("at") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
        "spans",
    )
