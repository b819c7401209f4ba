import re

from civicledger.llm.license_scan import PHRASES, TEMPLATES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MIT = TEMPLATES["mit-notice"]
TEXTS = {
    0: None,
    1: "",
    2: "mit",
    3: "The MIT License; not the mitlicense, but MIT\n-- License and the GNU general public LICENSE.",
    4: "café " * 20_000 + MIT,
    5: "intro words " + MIT.replace("free of charge", "entirely free of any charge").replace("publish", "") + " outro",
    6: "Permission is hereby granted to read on.",
    7: "Licensed under CC BY-NC 4.0. Licensed under CC BY-NC 4.0.",
    8: "mit license " * 3,
}


def brute(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    at = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    places = [i for i, _ in at]
    return len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in at}))


def test_phrases_equal_plain_search_and_templates_are_found(spark):
    rows = [(i, t, "clash") for i, t in TEXTS.items()] + [(7, TEXTS[7], None), (None, TEXTS[5], None)]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, labels string")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == brute(TEXTS[5 if r.doc_id is None else r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    labels = {r.doc_id: r.labels for r in got}
    assert labels[4] == labels[5] == labels[None] == "mit-notice"
    assert labels[6] == labels[2] == "" and labels[7] == "cc-by-nc-4.0-notice"
    (span,) = next(r for r in got if r.doc_id == 5).spans
    assert (span.first_word, span.last_word) == (2, len(WORD.findall(TEXTS[5])) - 2) and span.score < 1
    (whole,) = next(r for r in got if r.doc_id == 4).spans
    assert whole.score == 1 and whole.first_word == 20_000


# Usual ways to put a work under a licence, as they stand in files, and the labels they get.
NOTICES = {
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.""": "isc-notice",
    """// This Source Code Form is subject to the terms of the Mozilla Public
    // License, v. 2.0. If a copy of the MPL was not distributed with this
    // file, You can obtain one at https://mozilla.org/MPL/2.0/.""": "mpl-2.0-notice",
    "This is free and unencumbered software released into the public domain.": "unlicense-notice",
    "Text and images: licensed under CC BY 4.0": "cc-by-4.0-notice",
    "Licensed under CC BY-SA 4.0.": "cc-by-sa-4.0-notice",
    "Available under CC BY-NC-SA 3.0.": "cc-by-nc-sa-3.0-notice",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa-4.0-name",
    """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
    WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
    COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
    OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""": "mit-warranty",
    """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General
    Public License as published by the Free Software Foundation""": "lgpl-notice",
    """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
    License as published by the Free Software Foundation, either version 3 of the License""": "gpl-notice",
    "# SPDX-License-Identifier: BSD-3-Clause": "bsd-spdx",
    "The terms of the public library card are listed at the desk; the software is provided by the city.": "",
}


def test_usual_notices_get_their_own_label_only(spark):
    rows = list(enumerate(NOTICES))
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        assert ",".join(s.template for s in got[i].spans or []) == NOTICES[text]
        assert (got[i].score >= 0.6) == bool(NOTICES[text])


def test_every_template_finds_itself(spark):
    got = scan_licenses(spark.createDataFrame(list(TEMPLATES.items()), "doc_id string, text string")).collect()
    assert {r.doc_id: {s.template for s in r.spans} for r in got} == {label: {label} for label in TEMPLATES}


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
