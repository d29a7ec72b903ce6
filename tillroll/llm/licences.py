"""Recognise licences in texts by the sentences they are made of.

A text is cut into sentences; each is reduced to its lower-case letters and
digits and looked up among known licence sentences.  The identifiers found, in
text order, are then matched against the sentence sequences of each licence.
All of it happens inside the row, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import documents

# Known sentences, as they read in the licences and in usual notices.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                 "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
                 "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
                 "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                     "portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                 "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-compliance": "you may not use this file except in compliance with the License.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                 "the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                  "following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                  "following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                 "products derived from this software without specific prior written permission.",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc0-notice": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
"this work.",
    "isc-grant-2": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
                   "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                  "hereby granted.",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
                  "and to alter it and redistribute it freely, subject to the following restrictions:",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
                   "and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, "
                   "distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to "
                   "permit third-parties to whom the Software is furnished to do so, all subject to the following:",
    "epl1-header": "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
                   "v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    "epl2-header": "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
                   "2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "epl2-header-v": "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                     "License v. 2.0 which is available at http://www.eclipse.org/legal/epl-2.0.",
}
# (licence, sentences that must follow each other); known sentences of other licences in between break a match.
LICENCES = (
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-grant", "mit-condition")),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-header", "apache-compliance")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MPL-2.0", ("mpl-notice",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC0-1.0", ("cc0-notice",)),
    ("ISC", ("isc-grant-2",)),
    ("0BSD", ("0bsd-grant",)),
    ("Unlicense", ("unlicense-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("boost-grant",)),
    ("EPL-1.0", ("epl1-header",)),
    ("EPL-2.0", ("epl2-header",)),
    ("EPL-2.0", ("epl2-header-v",)),
)
# Names that follow "licensed under" in short notices.
NAMES = {
    "MIT": ("MIT",), "ISC": ("ISC License",), "Apache-2.0": ("Apache License 2.0", "Apache 2.0 License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License"), "0BSD": ("0BSD License",),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "MPL 2.0"),
    "EPL-1.0": ("Eclipse Public License 1.0", "Eclipse Public License, version 1.0", "EPL 1.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License, version 2.0", "EPL 2.0"),
    "Unlicense": ("Unlicense",), "Zlib": ("zlib License",),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0", "Boost Software License"),
    "CC0-1.0": ("CC0 1.0",), "CC-BY-ND-4.0": ("CC BY-ND 4.0",), "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",),
    "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0",),
}
# (short name, full name, version in the identifier, version as written)
GNU = (
    ("GPL", "GNU General Public License", "2.0", "2"), ("GPL", "GNU General Public License", "3.0", "3"),
    ("LGPL", "GNU Library General Public License", "2.0", "2"), ("LGPL", "GNU Lesser General Public License", "2.1", "2.1"),
    ("LGPL", "GNU Lesser General Public License", "3.0", "3"), ("AGPL", "GNU Affero General Public License", "3.0", "3"),
)
for short, full, number, version in GNU:
    spdx, by = f"{short}-{number}", "as published by the Free Software Foundation"
    grant = f"you can redistribute it and/or modify it under the terms of the {full}"
    later = f"either version {version} of the License, or (at your option) any later version."
    # The older wording has a semicolon where the newer has a comma.
    SENTENCES |= {f"{spdx}-header": f"{grant} {by}, {later}", f"{spdx}-header-old": f"{grant} {by}; {later}",
                  f"{spdx}-header-only": f"{grant} version {version} {by}."}
    LICENCES += ((f"{spdx}-or-later", (f"{spdx}-header",)), (f"{spdx}-or-later", (f"{spdx}-header-old",)),
                 (f"{spdx}-only", (f"{spdx}-header-only",)))
    names = [f"{name}{sep}{v}" for name in (full, f"GNU {short}", short) for sep in (" version ", " v", " ") for v in {version, number}]
    NAMES |= {f"{spdx}-only": (*names, f"{spdx}-only"),
              f"{spdx}-or-later": tuple(name + end for name in names for end in ("+", " or later", " or any later version"))}
LICENCES += tuple((name, (f"{name}-named",)) for name in NAMES)

# How short notices begin, in letters and digits only.
NOTICE = ("^(?:this(?:work|project|software|program|library|package|file|code|repository|document)is)?"
          "(?:licensed|released|distributed|available)under(?:thetermsof)?(?:the)?")
# A sentence ends with its mark and a blank; "v." only shortens a word.
MARKS = r"(?<=[.!?:;])(?<!\bv\.)\s+"
# It also ends at a line without letters and digits, as between the paragraphs of a comment, and at a copyright line.
SENTENCE_ENDS = MARKS + r"|\n[^\p{L}\p{N}\n]*\n|(?im:^[^\p{L}\p{N}\n]*copyright\s*(?:\(c\)|©|\d)[^\n]*)"
# Notices may also stand on a line of their own.
ALL_ENDS = SENTENCE_ENDS + r"|\n"


def normalised(sentence: Column) -> Column:
    """Lower-case letters and digits only, and a plus after a digit; comment signs at the start of lines don't matter."""
    return F.regexp_replace(F.regexp_replace(F.lower(sentence), r"(?<![0-9])\+|[^\p{L}\p{N}+]+", ""), NOTICE, "under")


def _key(piece: str) -> str:
    return re.sub(NOTICE, "under", re.sub(r"(?<![0-9])\+|[^a-z0-9+]+", "", piece.lower()))


def pieces(sentences: Mapping[str, str]) -> tuple[dict[str, str], dict[str, tuple[str, ...]]]:
    """Cut known sentences like texts: identifiers by normalised piece, and the pieces' identifiers by sentence."""
    known, parts = {}, {}
    for name, sentence in sentences.items():
        cut = [_key(piece) for piece in re.split(MARKS, sentence)]
        parts[name] = tuple(known.setdefault(piece, f"{name}-{i}" if i else name) for i, piece in enumerate(cut))
    for licence, names in NAMES.items():
        parts[f"{licence}-named"] = (f"{licence}-named",)
        for name in names:
            known.setdefault(_key(f"Licensed under the {name}."), f"{licence}-named")
    return known, parts


def sentence_ids(text: Column, ends: str, sentences: Mapping[str, str] = SENTENCES) -> Column:
    """Identifiers of the known sentences of ``text``, in text order."""
    known = F.create_map(*[F.lit(x) for item in pieces(sentences)[0].items() for x in item])
    longest = max(map(len, sentences.values()))
    found = F.filter(F.split(F.coalesce(text, F.lit("")), ends), lambda s: F.length(F.trim(s)).between(1, 2 * longest))
    return F.filter(F.transform(found, lambda s: F.try_element_at(known, normalised(s))), lambda i: i.isNotNull())


def matches(ids: Column, licences: Sequence[tuple[str, Sequence[str]]] = LICENCES) -> Column:
    """Licences whose sentence sequence occurs in ``ids``; of two that start alike, the longer one."""
    line = F.concat(F.lit(" "), F.array_join(ids, " "), F.lit(" "))
    parts = pieces(SENTENCES)[1]
    licences = [(name, sum((parts[s] for s in rule), ())) for name, rule in licences]
    found = []
    for name, rule in licences:
        hit = line.contains(" " + " ".join(rule) + " ")
        for _, other in licences:
            if len(other) > len(rule) and other[:len(rule)] == rule:
                hit = hit & ~line.contains(" " + " ".join(other) + " ")
        found.append(F.when(hit, F.lit(name)))
    return F.array_distinct(F.array_compact(F.array(*found)))


def find_licences(docs: DataFrame) -> DataFrame:
    """Add ``licence_sentences`` and ``licences`` (arrays of names) to every row of ``docs``, which has a column text.

    Texts are read twice, cut into sentences, and cut at both sentence and line
    ends, since notices often follow a line without a full stop.  Null and
    empty texts, and texts without a known sentence, get empty arrays.
    Repeated rows are independent.
    """
    readings = {f"_ids_{i}": sentence_ids(F.col("text"), ends) for i, ends in enumerate((SENTENCE_ENDS, ALL_ENDS))}
    # The mark between two readings keeps sentences of different ones from making up a sequence.
    ids = F.concat(*[x for name in readings for x in (F.col(name), F.array(F.lit("|")))])
    return (
        docs.withColumns(readings).withColumn("_ids", ids)
        .withColumn("licences", F.array_sort(matches(F.col("_ids"))))
        .withColumn("licence_sentences", F.array_remove(F.array_distinct("_ids"), "|"))
        .drop("_ids", *readings)
    )


def licences_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document of the corpus."""
    return find_licences(documents(spark, folder)).select("doc_id", "licence_sentences", "licences")
