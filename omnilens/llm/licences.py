"""Recognise licences in texts by their sentences.

Every text is split into normalised sentences.  Those that occur in a known
licence become that sentence's number, and the resulting sequence of numbers is
matched against the licences' own sequences, longest first, so that a licence
whose sentences begin another one does not shadow it.  Tags with SPDX
identifiers are read as expressions.  All of it is column
expressions in one narrow pass over the texts.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# What licence texts, notices and tags say, by SPDX identifier.  A licence may
# be written in several ways, each a list of consecutive passages, which are
# split into sentences like the texts.
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
    "permit persons to whom the Software is furnished to do so, subject to the following conditions"
)
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"
BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met"
)
BSD_SOURCE = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"
)
BSD_BINARY = (
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution"
)
BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission"
)
ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies"
)
ZERO_BSD_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
GNU_GRANTS = (
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the {1} as published by the "
    "Free Software Foundation, either version {2} of the License, or (at your option) any later version",
    "This {0} is free software; you can redistribute it and/or modify it under the terms of the {1} as published by the "
    "Free Software Foundation; either version {2} of the License, or (at your option) any later version",
)
APACHE_TERMS = "You may not use this file except in compliance with the License"
MOZILLA_TERMS = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
ZLIB_GRANT = (
    "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
    "and redistribute it freely, subject to the following restrictions"
)
BOOST_GRANT = (
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and "
    "transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software "
    "is furnished to do so, all subject to the following"
)
UNLICENSE = "This is free and unencumbered software released into the public domain"

NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "ISC": ["ISC License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "Zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License 1.0", "Boost Software License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, version 2.0", "Eclipse Public License - v 2.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
}
NOTICES = ["{}", "Released under the {}", "Licensed under the {}", "Licensed under {}", "This work is licensed under the {}",
           "This work is licensed under a {}", "Distributed under the {}", "This project is licensed under the {}", "Released under {}"]


# How the full texts begin: the title with its date.
TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
}


def gnu_grants(licence: str, version: float) -> list[list[str]]:
    """The notice of a GNU licence in its older and newer punctuation."""
    return [[grant.format(what, licence, version)] for grant in GNU_GRANTS for what in ("program", "library")]


TEXTS = {
    "MIT": [[MIT_GRANT, MIT_NOTICE]],
    "BSD-2-Clause": [[BSD_GRANT, BSD_SOURCE, BSD_BINARY]],
    "BSD-3-Clause": [[BSD_GRANT, BSD_SOURCE, BSD_BINARY, BSD_NAMES]],
    "ISC": [[ISC_GRANT]],
    "0BSD": [[ZERO_BSD_GRANT]],
    "GPL-2.0": gnu_grants("GNU General Public License", 2),
    "GPL-3.0": gnu_grants("GNU General Public License", 3),
    "LGPL-2.1": gnu_grants("GNU Lesser General Public License", 2.1),
    "LGPL-3.0": gnu_grants("GNU Lesser General Public License", 3),
    "AGPL-3.0": gnu_grants("GNU Affero General Public License", 3),
    "Apache-2.0": [["Licensed under the Apache License, Version 2.0 (the \"License\")", APACHE_TERMS]],
    "MPL-2.0": [[MOZILLA_TERMS]],
    "Zlib": [[ZLIB_GRANT]],
    "BSL-1.0": [[BOOST_GRANT]],
    "Unlicense": [[UNLICENSE]],
}

# A tag such as "SPDX-License-Identifier: (MIT OR Apache-2.0)" or "license = 'GPL-3.0-only'" in
# lower case: licences joined by and, or, with.
IDS = {k.lower(): k for k in {**NAMES, **TEXTS}}
VERSIONS = r"(?:-only|-or-later|\+)?"
TAG = (
    r"licen[cs]e(?:-identifier)?[\"']?\s*[:=]\s*[\"']?(\(*(?:" + "|".join(map(re.escape, IDS)) + ")" + VERSIONS
    + r"(?![a-z0-9-])\)*(?:\s+(?:and|or|with)\s+\(*[a-z0-9.+-]+\)*)*)"
)

# Texts are read twice: with wrapped lines joined, and line by line.  The point
# of "v. 2.0" ends no sentence, and a line of comment marks counts as blank.
STOP = r"(?<!\bv)[.!?;]+\s+"
SENTENCE_END = STOP + r"|:\s*\n\s*|\n[\s*#/;%-]*\n"
LINE_END = STOP + r"|\n"
# Every known sentence holds one of these.
HINTS = ("licen", "permission", "redistribut", "unencumbered", "gpl", "cc", "creative", "free software")


def normal(sentence: str) -> str:
    """Lower-cased words and numbers of a sentence, single-spaced."""
    return " ".join(re.findall(r"[a-z0-9]+", sentence.lower()))


def sentences(passage: str) -> list[str]:
    """Normalised sentences of a passage, split where texts are."""
    return [s for s in map(normal, re.split(SENTENCE_END, passage.lower())) if s]


def licence_rules() -> list[tuple[str, list[str]]]:
    """All ways to write each licence, as normalised sentences, the longest first."""
    rules = [(k, [s for passage in way for s in sentences(passage)]) for k, ways in TEXTS.items() for way in ways]
    rules += [(k, sentences(notice.format(name))) for k, names in NAMES.items() for name in names for notice in NOTICES]
    rules += [(k, sentences(title)) for k, title in TITLES.items()]
    return sorted(rules, key=lambda r: (-len(r[1]), r[0]))


def tagged(text: Column) -> Column:
    """Licences named by the tags of a text."""
    tags = F.regexp_extract_all(F.lower(text), F.lit(TAG), F.lit(1))
    names = F.transform(F.split(F.array_join(tags, " "), r"[\s()]+"), lambda s: F.regexp_replace(s, VERSIONS + r"\.?$", ""))
    ids = F.create_map(*[F.lit(x) for pair in IDS.items() for x in pair])
    return F.transform(F.filter(names, lambda s: s.isin(list(IDS))), lambda s: ids[s])


def _recognised(text: Column, ends: str, numbers: dict[str, int], rules: list[tuple[str, str]]) -> Column:
    """Licences found in a text that is split at ``ends``."""
    known = F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair])
    parts = F.transform(F.split(F.lower(text), ends), lambda s: F.trim(F.regexp_replace(s, "[^a-z0-9]+", " ")))
    found = F.transform(F.filter(parts, lambda s: s.isin(list(numbers))), lambda s: F.concat(F.lit("<"), known[s], F.lit(">")))
    ways = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(way).alias("way")) for name, way in rules])
    start = F.struct(F.array_join(found, "").alias("rest"), F.array().cast("array<string>").alias("names"))

    def match(state: Column, rule: Column) -> Column:
        here = F.contains(state["rest"], rule["way"])
        return F.struct(
            # What a rule has used is cut out, so that shorter rules cannot use it again.
            F.when(here, F.replace(state["rest"], rule["way"], F.lit("|"))).otherwise(state["rest"]).alias("rest"),
            F.when(here, F.array_append(state["names"], rule["name"])).otherwise(state["names"]).alias("names"),
        )

    return F.when(F.size(found) > 0, F.aggregate(ways, start, match)["names"]).otherwise(F.array().cast("array<string>"))


def licences(docs: DataFrame) -> DataFrame:
    """Licences that the texts of ``docs`` (``doc_id``, ``text``) state.

    One row per row of ``docs`` that holds a licence: ``doc_id`` and
    ``licences``, the distinct SPDX identifiers in alphabetical order, without
    ``-only`` or ``-or-later``; tags may join several.  Case,
    punctuation and spacing make no difference.  Null and empty texts hold
    none; repeated rows each keep their row; other columns are ignored.
    """
    rules = licence_rules()
    numbers = {s: i for i, s in enumerate(dict.fromkeys(s for _, way in rules for s in way))}
    ways = [(name, "".join(f"<{numbers[s]}>" for s in way)) for name, way in rules]
    low = F.lower("text")
    hinted = docs.where(F.exists(F.array(*[F.contains(low, F.lit(h)) for h in HINTS]), lambda x: x))
    text = F.col("text")
    found = F.concat(tagged(text), *[_recognised(text, ends, numbers, ways) for ends in (SENTENCE_END, LINE_END)])
    return hinted.select("doc_id", F.array_sort(F.array_distinct(found)).alias("licences")).where(F.size("licences") > 0)


def licences_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences stated in ``documents``."""
    return licences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
