"""Licences named in texts, recognised by known sentences.

Texts are normalised (lower case, letters, digits and sentence or line ends
only) and searched for known licence sentences, wherever their lines break. The identifiers found, in the order of
the text, are then held against ordered rules. A rule that matches uses up its
identifiers, so a longer licence is not also reported as a shorter one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _gnu(name: str = "") -> str:
    return (f"this program is free software you can redistribute it and or modify it under the terms of the gnu {name}general "
            "public license as published by the free software foundation ")


def _or_later(name: str, version: str) -> list[str]:
    return [f"{_gnu(name)}either version {version} of the license or at your option any later version"]


_GPL = _gnu()


def _creative_commons(short: str, long: str) -> list[str]:
    return [f"licensed under cc {short} 4 0", f"this work is licensed under cc {short} 4 0",
            *(f"this work is licensed under {the} creative commons {long} 4 0 international license" for the in ("a", "the"))]


#: Known sentences in normal form, by identifier.
SENTENCES = {
    "apache-2-title": ["apache license version 2 0 january 2004"],
    "apache-2-notice": ["licensed under the apache license version 2 0", "licensed under the apache license 2 0",
                        "licensed under the apache license version 2 0 the license"],
    "apache-2-compliance": ["you may not use this file except in compliance with the license"],
    "apache-2-as-is": ["unless required by applicable law or agreed to in writing software distributed under the "
                       "license is distributed on an as is basis without warranties or conditions of any kind "
                       "either express or implied"],
    "mit-notice": ["released under the mit license", "licensed under the mit license", "the mit license",
                   "the mit license mit", "mit license", "this project is licensed under the mit license"],
    "mit-grant": ["permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files the software to deal in the software without restriction including "
                  "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                  "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                  "the following conditions"],
    "gpl-3-notice": ["this work is licensed under the gnu general public license version 3",
                     "licensed under the gnu general public license version 3"],
    "gpl-2-notice": ["this work is licensed under the gnu general public license version 2",
                     "licensed under the gnu general public license version 2"],
    "gpl-3-title": ["gnu general public license version 3 29 june 2007"],
    "gpl-2-title": ["gnu general public license version 2 june 1991"],
    "gpl-redistribute": _or_later("", "3"),
    "gpl-2-redistribute": _or_later("", "2"),
    "lgpl-3-title": ["gnu lesser general public license version 3 29 june 2007"],
    "lgpl-2-1-title": ["gnu lesser general public license version 2 1 february 1999"],
    "lgpl-3-redistribute": _or_later("lesser ", "3"),
    "lgpl-2-1-redistribute": _or_later("lesser ", "2 1"),
    "agpl-3-title": ["gnu affero general public license version 3 19 november 2007"],
    "agpl-3-redistribute": _or_later("affero ", "3"),
    "gpl-3-only": [_GPL + "version 3", _GPL + "version 3 of the license"],
    "gpl-2-only": [_GPL + "version 2", _GPL + "version 2 of the license"],
    "cc-by-nc-4-notice": _creative_commons("by nc", "attribution noncommercial"),
    "cc-by-sa-4-notice": _creative_commons("by sa", "attribution sharealike"),
    "cc-by-4-notice": _creative_commons("by", "attribution"),
    "bsd-redistribute": ["redistribution and use in source and binary forms with or without modification are permitted "
                         "provided that the following conditions are met"],
    "bsd-no-endorsement": ["neither the name of the copyright holder nor the names of its contributors may be used to "
                           "endorse or promote products derived from this software without specific prior written permission"],
    "mpl-2-title": ["mozilla public license version 2 0"],
    "mpl-2-notice": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "isc-grant": [f"permission to use copy modify {and_or} distribute this software for any purpose with or without fee is "
                  "hereby granted provided that the above copyright notice and this permission notice appear in all copies"
                  for and_or in ("and or", "and")],
    "unlicense-notice": ["this is free and unencumbered software released into the public domain"],
}

#: Names that stand in the place of others, and the wording under which the sentence is known.
_NAMES = [
    (r"\n(?:the\s)?names?\sof\s[a-z0-9\s]{1,200}?\smay\snot\sbe\sused\sto\s",
     "\nneither the name of the copyright holder nor the names of its contributors may be used to "),
    (r"\bneither\sthe\snames?\sof\s[a-z0-9\s]{1,200}?\sn?or\s(?:the\s)?names\sof\s(?:its|their|any)\scontributors",
     "neither the name of the copyright holder nor the names of its contributors"),
    (r"\n[^\n]{1,100}?\sis\sfree\ssoftware(?=\syou\s(?:can|may)\sredistribute)", "\nthis program is free software"),
]

#: Short identifiers in "SPDX-License-Identifier" lines, with the licences they name and whether these allow any use.
SPDX = {"Apache-2.0": ("Apache-2.0", True), "MIT": ("MIT", True), "BSD-2-Clause": ("BSD-2-Clause", True),
        "BSD-3-Clause": ("BSD-3-Clause", True), "ISC": ("ISC", True), "Unlicense": ("Unlicense", True),
        "CC-BY-4.0": ("CC-BY-4.0", True), "CC-BY-SA-4.0": ("CC-BY-SA-4.0", False), "CC-BY-NC-4.0": ("CC-BY-NC-4.0", False),
        "MPL-2.0": ("MPL-2.0", False), "GPL-2.0-only": ("GPL-2.0", False), "GPL-2.0-or-later": ("GPL-2.0-or-later", False),
        "GPL-3.0-only": ("GPL-3.0", False), "GPL-3.0-or-later": ("GPL-3.0-or-later", False),
        "LGPL-2.1-only": ("LGPL-2.1", False), "LGPL-2.1-or-later": ("LGPL-2.1-or-later", False),
        "LGPL-3.0-only": ("LGPL-3.0", False), "LGPL-3.0-or-later": ("LGPL-3.0-or-later", False),
        "AGPL-3.0-only": ("AGPL-3.0", False), "AGPL-3.0-or-later": ("AGPL-3.0-or-later", False)}
SENTENCES |= {f"spdx-{tag.lower()}": [f"spdx license identifier {tag.lower().replace('-', ' ').replace('.', ' ')}"]
              for tag in SPDX}

#: Licence, whether it allows any use, and the identifiers that must follow one another. Order decides.
RULES = [
    ("Apache-2.0", True, ["apache-2-notice", "apache-2-compliance", "apache-2-as-is"]),
    ("Apache-2.0", True, ["apache-2-title", "apache-2-notice"]),
    ("Apache-2.0", True, ["apache-2-title"]),
    ("Apache-2.0", True, ["apache-2-notice"]),
    ("MIT", True, ["mit-notice", "mit-grant"]),
    ("MIT", True, ["mit-grant"]),
    ("MIT", True, ["mit-notice"]),
    # Full texts end with a sample of the notice, which is not one.
    ("GPL-3.0", False, ["gpl-3-title", "gpl-redistribute"]),
    ("GPL-3.0", False, ["gpl-3-title"]),
    ("GPL-2.0", False, ["gpl-2-title", "gpl-2-redistribute"]),
    ("GPL-2.0", False, ["gpl-2-title"]),
    ("LGPL-3.0", False, ["lgpl-3-title"]),
    ("LGPL-2.1", False, ["lgpl-2-1-title", "lgpl-2-1-redistribute"]),
    ("LGPL-2.1", False, ["lgpl-2-1-title"]),
    ("AGPL-3.0", False, ["agpl-3-title", "agpl-3-redistribute"]),
    ("AGPL-3.0", False, ["agpl-3-title"]),
    ("LGPL-3.0-or-later", False, ["lgpl-3-redistribute"]),
    ("LGPL-2.1-or-later", False, ["lgpl-2-1-redistribute"]),
    ("AGPL-3.0-or-later", False, ["agpl-3-redistribute"]),
    ("GPL-3.0-or-later", False, ["gpl-redistribute"]),
    ("GPL-2.0-or-later", False, ["gpl-2-redistribute"]),
    ("GPL-3.0", False, ["gpl-3-only"]),
    ("GPL-3.0", False, ["gpl-3-notice"]),
    ("GPL-2.0", False, ["gpl-2-only"]),
    ("GPL-2.0", False, ["gpl-2-notice"]),
    ("CC-BY-NC-4.0", False, ["cc-by-nc-4-notice"]),
    ("CC-BY-SA-4.0", False, ["cc-by-sa-4-notice"]),
    ("CC-BY-4.0", True, ["cc-by-4-notice"]),
    ("BSD-3-Clause", True, ["bsd-redistribute", "bsd-no-endorsement"]),
    ("BSD-2-Clause", True, ["bsd-redistribute"]),
    ("MPL-2.0", False, ["mpl-2-title", "mpl-2-notice"]),
    ("MPL-2.0", False, ["mpl-2-title"]),
    ("MPL-2.0", False, ["mpl-2-notice"]),
    ("ISC", True, ["isc-grant"]),
    ("Unlicense", True, ["unlicense-notice"]),
    *((name, free, [f"spdx-{tag.lower()}"]) for tag, (name, free) in SPDX.items()),
]

#: Every known sentence holds one of these; other texts are not searched.
_HINT = r"(?i)licen[cs]e|permission is hereby|permission to use|unencumbered|redistribut|endorse|\bCC BY"


def _identified(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order.

    A known sentence starts and ends at a line end or at closing punctuation before
    white space. Within it there may be any of these, as in "v. 2.0".
    """
    known = {form: name for name, forms in SENTENCES.items() for form in forms}
    ends = F.regexp_replace(F.concat(F.lit("\n"), F.lower(text), F.lit("\n")), r"[.!?:;]\s", "\n")
    normal = F.regexp_replace(F.regexp_replace(ends, r"[^a-z0-9\n]+", " "), r" ?\n[ \n]*", "\n")
    for names, known_as in _NAMES:
        normal = F.regexp_replace(normal, names, known_as)
    # Longest first, so that a sentence is not taken for its own beginning.
    forms = "|".join(form.replace(" ", r"\s") for form in sorted(known, key=len, reverse=True))
    names = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    return F.transform(F.regexp_extract_all(normal, F.lit(rf"\n({forms})(?=\n)"), F.lit(1)),
                       lambda s: F.try_element_at(names, F.translate(s, "\n", " ")))


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, sentences, licenses, any_use) of every row.

    ``sentences`` lists the identifiers found in order, ``licenses`` the
    licences that rules derive from them, each once. ``any_use`` is true if all
    of them allow any use, and null without a licence. Sentences may span lines or
    stand on lines without closing punctuation. A null or empty text has none;
    repeated rows give repeated rows. Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    hinted = F.when(F.col("text").rlike(_HINT), F.col("text"))
    rows = rows.select("doc_id", F.coalesce(_identified(hinted), F.array().cast("array<string>")).alias("sentences"))
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(free).alias("free"),
                               F.lit("".join(f"<{s}>" for s in needs)).alias("needs")) for name, free, needs in RULES])
    start = F.struct(F.concat(F.lit(""), F.array_join(F.transform("sentences", lambda s: F.concat(F.lit("<"), s, F.lit(">"))), ""))
                     .alias("left"), F.array().cast("array<struct<name:string,free:boolean>>").alias("found"))
    matched = F.aggregate(rules, start, lambda done, rule: F.when(
        F.contains(done.left, rule.needs),
        F.struct(F.replace(done.left, rule.needs, F.lit("|")).alias("left"),
                 F.concat(done.found, F.array(F.struct(rule["name"].alias("name"), rule.free.alias("free")))).alias("found")))
        .otherwise(done), lambda done: done.found)
    rows = rows.withColumn("found", F.when(F.size("sentences") > 0, matched))
    return rows.select("doc_id", "sentences",
                       F.coalesce(F.array_distinct(F.transform("found", lambda x: x["name"])), F.array().cast("array<string>"))
                       .alias("licenses"),
                       F.when(F.size("found") > 0, F.forall("found", lambda x: x.free)).alias("any_use"))
