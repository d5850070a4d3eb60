"""Text statistics against plain counting, learnt rules, and licence sentences."""

import random
import re

from cropsignal.llm import licenses, quality_rules as qr


def counted(text):
    """The base counts of one text, word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    again = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_statistics(spark):
    rng = random.Random(2)
    texts = [None, "", " \t", "one", "a b c d e f g h", "a b c d e f g h a b c d e f g h", " x y\n\n y\n y\nz # <b>", "same " * 50]
    texts += [" ".join(rng.choice(["a", "b", "é\n", "c#", "\n"]) for _ in range(rng.randrange(60))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, words int")
    got = qr.text_statistics(docs).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == {i: counted(t) for i, t in enumerate(texts)}


def test_rules_find_the_bad_and_spare_the_good(spark):
    rng = random.Random(3)
    rows = []
    for i in range(900):
        words = [rng.choice(["river", "mill", "of", "old", "stone"]) for _ in range(rng.randrange(20, 90))]
        good = rng.random() < 0.7
        rows.append((i, " ".join(w if good else rng.choice([w + "$$", w.upper()]) for w in words), int(good)))
    found = qr.text_statistics(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 600] + [(None, 0), (1, None)], "doc_id long, quality int")
    rules = qr.learn(found, labels)
    judged = {r.doc_id: r.rule for r in found.select("doc_id", rules.verdict().alias("rule")).collect()}
    held = [(judged[i] is None) == bool(q) for i, _, q in rows if i >= 600]
    assert rules.rules and sum(held) / len(held) > 0.95
    assert qr.learn(found, labels.where("quality = 1")).rules == []
    assert qr.learn(found.limit(0), labels).rules == []


def learnt_from(spark, rows):
    """Whether learnt rules reject each of ``rows``, (bad, symbol_share, mean_word, echo_share); other statistics are 0."""
    stats = spark.createDataFrame([(i, int(not bad), *map(float, rest), 0.0, 0.0, 0.0) for i, (bad, *rest) in enumerate(rows)],
                                  "doc_id long, quality int, symbol_share double, mean_word double, echo_share double, "
                                  "capital_share double, repeat_share double, dup_line_share double")
    rules = qr.learn(stats.drop("quality"), stats.select("doc_id", "quality"))
    judged = {r.doc_id: r.rule is not None for r in stats.select("doc_id", rules.verdict().alias("rule")).collect()}
    return [judged[i] for i in range(len(rows))]


def test_rules_find_junk_that_is_rare(spark):
    rng = random.Random(4)
    rows = [(False, rng.random() / 10, rng.gauss(5, 1), 0) for _ in range(4000)]
    rows += [(True, 0.3 + rng.random() / 10, rng.gauss(5, 1), 0) for _ in range(40)]
    assert learnt_from(spark, rows) == [bad for bad, *_ in rows]


def test_an_imprecise_rule_does_not_end_the_search(spark):
    rng = random.Random(5)
    rows = [(False, rng.random() / 10, rng.gauss(5, 0.5), 0) for _ in range(1000)]
    rows += [(i % 3 > 0, rng.random() / 10, 12 + rng.random(), 0) for i in range(600)]    # alike, good or bad
    junk = [(True, 0.3 + rng.random() / 10, rng.gauss(5, 0.5), 0) for _ in range(100)]
    assert all(learnt_from(spark, rows + junk)[len(rows):])


def test_rules_find_what_earlier_rules_left_of_a_kind(spark):
    rng = random.Random(6)
    rows = [(False, rng.random() / 10, rng.gauss(5, 0.5), rng.random() / 10) for _ in range(1000)]
    rows += [(True, 0.3 + rng.random() / 10, rng.gauss(5, 0.5), 0.5 + rng.random() / 10) for _ in range(200)]
    rows += [(True, rng.random() / 10, rng.gauss(5, 0.5), 0.5 + rng.random() / 10) for _ in range(6)]
    rows += [(True, 0.3 + rng.random() / 10, rng.gauss(5, 0.5), rng.random() / 10) for _ in range(60)]
    assert learnt_from(spark, rows) == [bad for bad, *_ in rows]


def test_licenses(spark):
    cases = {
        None: ([], None), "": ([], None), "No such thing. License?": ([], None),
        "x |\nReleased under the MIT License.": (["MIT"], True),
        "Licensed under the Apache License, Version 2.0. Licensed under CC BY-NC 4.0.": (["Apache-2.0", "CC-BY-NC-4.0"], False),
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that "
        "the following conditions are met:": (["BSD-2-Clause"], True),
        "This work is licensed under the GNU General Public License, version 3.\n" * 3: (["GPL-3.0"], False),
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(cases)], "doc_id int, text string, found string")
    got = {r.doc_id: (r.licenses, r.any_use) for r in licenses.find_licenses(docs).collect()}
    assert got == dict(enumerate(cases.values()))


BSD_2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
"""
BSD_3 = BSD_2 + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


def test_a_notice_beside_a_wrapped_license(spark):
    notice = "Licensed under CC BY-NC 4.0\nCopyright 2020 A. Writer\n"
    docs = spark.createDataFrame([(0, notice + "\n" + BSD_3), (1, notice + BSD_3)], "doc_id int, text string")
    for row in licenses.find_licenses(docs).collect():
        assert row.sentences == ["cc-by-nc-4-notice", "bsd-redistribute", "bsd-no-endorsement"]
        assert (row.licenses, row.any_use) == (["CC-BY-NC-4.0", "BSD-3-Clause"], False)


APACHE = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License."""
MIT = """The MIT License (MIT)

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
GPL = """ * This program is free software{} you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation{}
 *
 * This program is distributed in the hope that it will be useful,"""
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""
CC = "This work is licensed under the Creative Commons Attribution{} 4.0\nInternational License. To view a copy, visit"


def test_original_license_headers(spark):
    cases = [
        (APACHE, ["Apache-2.0"], True), (MIT, ["MIT"], True), (BSD_2, ["BSD-2-Clause"], True),
        (BSD_3, ["BSD-3-Clause"], True), (MPL, ["MPL-2.0"], False),
        (GPL.format(":", ", either version 3 of the License, or\n * (at your option) any later version."), ["GPL-3.0-or-later"], False),
        (GPL.format(";", "; either version 2 of the License, or\n * (at your option) any later version."), ["GPL-2.0-or-later"], False),
        (GPL.format(":", ", version 3 of the License."), ["GPL-3.0"], False),
        (GPL.format(";", "; version 2."), ["GPL-2.0"], False),
        (CC.format(""), ["CC-BY-4.0"], True), (CC.format("-NonCommercial"), ["CC-BY-NC-4.0"], False),
        (CC.format("-ShareAlike"), ["CC-BY-SA-4.0"], False),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, *_) in enumerate(cases)], "doc_id int, text string")
    got = {r.doc_id: (r.licenses, r.any_use) for r in licenses.find_licenses(docs).collect()}
    assert got == {i: (names, free) for i, (_, names, free) in enumerate(cases)}


GNU = """ * {} is free software{} you can redistribute it and/or
 * modify it under the terms of the GNU {} General Public
 * License as published by the Free Software Foundation{} either
 * version {} of the License, or (at your option) any later version."""
GPL_3_TEXT = """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>

                            Preamble

  The GNU General Public License is a free, copyleft license for
software and other kinds of works.

    <one line to give the program's name and a brief idea of what it does.>

    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""


def test_named_holders_tags_and_full_texts(spark):
    named = "Google Inc. nor the names of its\ncontributors may"
    cases = [
        (BSD_3.replace("the copyright holder nor the names of its\n   contributors may", named), ["BSD-3-Clause"], True),
        (BSD_2 + "3. The name of the author may not be used to endorse or promote products\n   derived from this software "
                 "without specific prior written permission.", ["BSD-3-Clause"], True),
        ("# SPDX-License-Identifier: Apache-2.0\nimport os\n", ["Apache-2.0"], True),
        ("// SPDX-License-Identifier: GPL-2.0-or-later\n", ["GPL-2.0-or-later"], False),
        ("Licensed under the Apache License 2.0.", ["Apache-2.0"], True),
        (GNU.format("This library", ";", "Lesser", ";", "2.1"), ["LGPL-2.1-or-later"], False),
        (GNU.format("Example Tool", ":", "Affero", ",", "3"), ["AGPL-3.0-or-later"], False),
        (GPL_3_TEXT, ["GPL-3.0"], False), (ISC, ["ISC"], True),
        ("This is free and unencumbered software released into the public domain.\n\nAnyone is free to", ["Unlicense"], True),
        ("The license of my car is free software, they say.", [], None),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, *_) in enumerate(cases)], "doc_id int, text string")
    got = {r.doc_id: (r.licenses, r.any_use) for r in licenses.find_licenses(docs).collect()}
    assert got == {i: (names, free) for i, (_, names, free) in enumerate(cases)}
    assert licenses.find_licenses(docs.limit(0)).collect() == []
