"""Finding licences in texts by their sentences, with SQL expressions only.

Texts are normalised and searched for known licence sentences, however their lines are wrapped. A licence is found where the
identifiers of its rule follow each other. Rules are ordered: a longer or more exact one comes first, and
sentences that it explains are not given to later ones.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallyframe.sources.tables import table_path

#: Known sentences by identifier.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-warranty": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-line": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "mit-line": "Released under the MIT License.",
    "bsd-line": "Licensed under the BSD 3-Clause License.",
    "gpl3-line": "Licensed under the GNU General Public License, version 3.",
    "gpl3-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl2-grant": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "mpl-grant": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc-by-nd": "Licensed under CC BY-ND 4.0.",
    "cc-by-long": "Licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-long": "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "apache-text": "Apache License Version 2.0, January 2004",
    "mpl-text": "Mozilla Public License Version 2.0 1. Definitions",
    "epl-2-grant": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "epl-1-grant": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
    "zlib-grant": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\")",
    "boost-line": "Distributed under the Boost Software License, Version 1.0.",
    "cc0-text": "Creative Commons Legal Code CC0 1.0 Universal",
    # The notice that GNU licences tell authors to attach; it says nothing about the text that quotes it.
    "pattern": "<name of author> This program is free software: you can redistribute it and/or modify it",
    "pattern-2": "<name of author> This library is free software; you can redistribute it and/or modify it",
}
#: Licence and the sentences that make it, the first match first.
RULES = (
    ("MIT", "mit-grant mit-notice mit-warranty"), ("BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-endorse"),
    ("BSD-2-Clause", "bsd-grant bsd-source bsd-binary"), ("MIT", "mit-grant mit-notice"), ("MIT", "mit-grant"),
    ("ISC", "isc-grant"), ("Apache-2.0", "apache-grant"), ("Apache-2.0", "apache-line"), ("MIT", "mit-line"),
    ("BSD-3-Clause", "bsd-line"), ("GPL-3.0-only", "gpl3-line"), ("GPL-3.0-or-later", "gpl3-grant"), ("GPL-2.0-or-later", "gpl2-grant"),
    ("MPL-2.0", "mpl-grant"), ("CC-BY-4.0", "cc-by"), ("CC-BY-SA-4.0", "cc-by-sa"), ("CC-BY-NC-4.0", "cc-by-nc"), ("CC-BY-ND-4.0", "cc-by-nd"),
    ("CC-BY-4.0", "cc-by-long"), ("CC-BY-SA-4.0", "cc-by-sa-long"), ("Apache-2.0", "apache-text"), ("MPL-2.0", "mpl-text"),
    ("EPL-2.0", "epl-2-grant"), ("EPL-1.0", "epl-1-grant"), ("Unlicense", "unlicense-grant"), ("Zlib", "zlib-grant"),
    ("BSL-1.0", "boost-grant"), ("BSL-1.0", "boost-line"), ("CC0-1.0", "cc0-text"),
)
#: What licences are called in notices.
NAMES = {
    "MIT": "MIT License|MIT|Expat License", "ISC": "ISC License|ISC", "Zlib": "zlib License|zlib", "Unlicense": "Unlicense",
    "Apache-2.0": "Apache License 2.0|Apache License 2|Apache 2.0|Apache 2|Apache Software License 2.0|Apache Public License 2.0",
    "BSD-3-Clause": "BSD 3-Clause|3-Clause BSD|New BSD|Modified BSD|Revised BSD", "BSD-2-Clause": "BSD 2-Clause|2-Clause BSD|Simplified BSD|FreeBSD License",
    "MPL-2.0": "Mozilla Public License 2.0|MPL 2.0|MPL 2", "EPL-1.0": "Eclipse Public License 1.0|EPL 1.0", "EPL-2.0": "Eclipse Public License 2.0|EPL 2.0",
    "BSL-1.0": "Boost Software License 1.0|Boost License 1.0", "CC0-1.0": "CC0 1.0|CC0|Creative Commons Zero 1.0|Creative Commons CC0 1.0",
}
for _kind, _long in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_kind}-{_version}"] = "|".join(f"{name} {_version}{area}" for name in (f"CC {_kind}", f"Creative Commons {_kind}", f"Creative Commons {_long}")
                                                  for area in ("", " International", " Unported", " Generic"))
#: GNU licences: their versions, and the date at the head of each full text.
GNU = {
    ("GPL", "General Public License"): {"2.0": "June 1991", "3.0": "29 June 2007"},
    ("LGPL", "Lesser General Public License"): {"2.1": "February 1999", "3.0": "29 June 2007"},
    ("LGPL", "Library General Public License"): {"2.0": "June 1991"},
    ("AGPL", "Affero General Public License"): {"3.0": "19 November 2007"},
}
LATER = (" or later", " or any later version", " or (at your option) any later version")
for (_short, _long), _dates in GNU.items():
    for _version, _date in _dates.items():
        _numbers = {_version, _version.removesuffix(".0")}
        _names = [f"{name} {number}" for name in (f"GNU {_long}", _long, f"GNU {_short}", _short) for number in _numbers]
        _only, _later = f"{_short}-{_version}-only", f"{_short}-{_version}-or-later"
        NAMES[_only] = "|".join([NAMES.get(_only, _names[0]), *_names, *(f"{x} only" for x in _names)])
        NAMES[_later] = "|".join(x + later for x in _names for later in LATER)
        _grant, _key = f"you can redistribute it and/or modify it under the terms of the GNU {_long}", _long.split()[0].lower()
        for _number in _numbers:
            _made = {f"{_grant} as published by the Free Software Foundation{either} version {_number}{end}": end for either in ("", " either") for end in (
                "", " of the License", *(f"{x}{later}" for x in ("", " of the License") for later in LATER))}
            _made |= {f"{_grant} version {_number} as published by the Free Software Foundation": ""}
            for _text, _end in _made.items():
                _rule = f"gnu-{_key}-{_version}-{'later' if 'later' in _end else 'only'}"
                SENTENCES[f"{_rule}:{len(SENTENCES)}"] = _text
        SENTENCES[f"gnu-{_key}-{_version}-text:"] = f"GNU {_long} Version {_version.removesuffix('.0')}, {_date}"
        RULES += ((_later, f"gnu-{_key}-{_version}-later"), (_only, f"gnu-{_key}-{_version}-only"), (_only, f"gnu-{_key}-{_version}-text"))
RULES += tuple((licence, f"{licence}{kind}") for licence in NAMES for kind in ("-notice", "-spdx"))
#: Every known sentence holds one of these; texts without any are passed over.
MARK = r"(?i)(?<!\p{L})(?:licen[cs]e|permission|redistribut|software|warrant|(?:released|distributed|published|provided|available)\s+under|cc0)"
#: Who is named in the last condition of BSD licences.
HOLDER = r"(?:(?<=neither the name of )|(?<=neither the names of ))(?:[a-z0-9]+ ){1,200}?(?=nor the names of its contributors)"


#: Wordings that mean the same, in lower case with single spaces, and what stands for them.
ALIKE = (
    (r"(?<![a-z0-9])licence", "license"),
    (r"(?<![a-z0-9])(?:version |v ?)(?=[0-9])|(?<=gpl)v(?=[0-9])", " "),
    (r"(?<![a-z0-9])(?:licensed|released|distributed|published|provided|available) under (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?", "licensed under "),
    (" +", " "),
    (HOLDER, "the copyright holder "),
)
#: Lines that name a licence without a sentence: "License: MIT", and a heading of its name alone.
LABELS = (
    r"(?im)^(\W*(?:[\w.-]+ )?)licen[cs]e:[ \t]*(?=[a-z])",
    r"(?m)^(\W*)(?=(?:The )?[A-Z][\w.+-]*(?:[ -][A-Z0-9(][\w.+)-]*){0,6} [Ll]icen[cs]e(?:,? (?:[Vv]ersion |v)?[0-9.]+)?[ \t]*$)(?:The )?",
)
#: Further licences in an SPDX line, as in "MIT OR Apache-2.0".
SPDX_MORE = r" (?:OR|AND) \(?(?<=SPDX-License-Identifier:[^\n]{0,2000})"


def normal_form(sentence: str) -> str:
    """A sentence as it is looked up: lower case, with single spaces for all but letters and digits, and one wording for many."""
    plain = re.sub("[^a-z0-9]+", " ", sentence.replace("+", " or later ").lower()).strip()
    for pattern, same in ALIKE:
        plain = re.sub(pattern, same, plain)
    return plain


def _known() -> dict[str, str]:
    """The identifier of each known sentence, notice and SPDX line in normal form."""
    known: dict[str, str] = {}
    for key, text in SENTENCES.items():
        known.setdefault(normal_form(text), key.split(":")[0])
    for licence, names in NAMES.items():
        spdx = {licence, licence.removesuffix("-only"), licence.replace("-or-later", "+")}
        for name in spdx:
            known.setdefault(normal_form(f"SPDX-License-Identifier: {name}"), f"{licence}-spdx")
        for name in (*names.split("|"), *spdx):
            known.setdefault(normal_form(f"licensed under {name}"), f"{licence}-notice")
    return known


def _any_of(sentences: list[str]) -> str:
    """A pattern of any of the sentences, the longest first, that looks at each first word once."""
    groups: dict[str, list[str]] = {}
    for sentence in sorted(sentences, key=len, reverse=True):
        first, _, rest = sentence.partition(" ")
        groups.setdefault(first, []).append(rest)
    return "(?<![a-z0-9])(?<!not )(?:" + "|".join(f"{first} (?:{'|'.join(rest)})" for first, rest in groups.items()) + ")(?![a-z0-9])"


KNOWN = _known()
ANY = _any_of(list(KNOWN))


def _identifiers(text: Column) -> Column:
    """The identifier of each known sentence of a text in order; ``?`` for what stands between, but for list marks.

    Lines may be wrapped anywhere and start with comment marks.
    """
    for label in LABELS:
        text = F.regexp_replace(text, label, "$1licensed under ")
    plain = F.replace(F.regexp_replace(text, SPDX_MORE, " SPDX-License-Identifier: "), F.lit("+"), F.lit(" or later "))
    plain = F.regexp_replace(F.lower(plain), "[^a-z0-9]+", " ")
    for pattern, same in ALIKE:
        plain = F.regexp_replace(plain, pattern, same)
    known = F.from_json(F.lit(json.dumps(KNOWN)), "map<string,string>")
    found = F.transform(F.regexp_extract_all(plain, F.lit(ANY), F.lit(0)), lambda s: F.element_at(known, s))
    between = F.transform(F.split(plain, ANY, -1), lambda gap: F.when(F.length(F.trim(gap)) > 2, F.array(F.lit("?"))).otherwise(F.array().cast("array<string>")))
    return F.flatten(F.zip_with(between, found, lambda gap, key: F.when(key.isNull(), gap).otherwise(F.array_append(gap, key))))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, licence, rule, times): the licences of each text, by the rule that found them and how often it did.

    Texts without a known licence, null and empty ones have no row. Repeated rows are reported each; other columns are ignored.
    """
    marked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").rlike(MARK))
    rest = F.concat(F.lit(" "), F.array_join(F.transform(_identifiers(F.col("text")), lambda x: F.concat(x, F.lit(" "))), " "))
    rules = F.array(*(F.struct(F.lit(name).alias("licence"), F.lit(rule).alias("rule")) for name, rule in RULES))

    def step(state: Column, rule: Column) -> Column:
        pattern = F.concat(F.lit(" "), F.replace(rule["rule"], F.lit(" "), F.lit("  ")), F.lit(" "))
        left = F.replace(state["rest"], pattern, F.lit(" ? "))
        # Each match is shorter by its length less that of the mark left in its place.
        times = ((F.length(state["rest"]) - F.length(left)) / (F.length(pattern) - 3)).cast("long")
        found = F.struct(rule["licence"].alias("licence"), rule["rule"].alias("rule"), times.alias("times"))
        return F.struct(left.alias("rest"), F.when(times > 0, F.array_append(state["found"], found)).otherwise(state["found"]).alias("found"))

    start = F.struct(F.col("rest"), F.array().cast("array<struct<licence:string,rule:string,times:bigint>>").alias("found"))
    found = marked.select("id", rest.alias("rest")).where("rest rlike '[a-z]'").select(
        "id", F.explode(F.aggregate(rules, start, step, lambda state: state["found"])).alias("m"))
    return found.select(F.col("id").alias(id_col), "m.licence", "m.rule", "m.times")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licences named or quoted in every document."""
    return find_licences(spark.read.parquet(table_path(root, "documents")))
