"""Licences stated in texts, recognised sentence by sentence.

Each sentence of a text is normalised and looked up among the known sentences
of licences. The identifiers found form a sequence, and a licence is stated
where its own sequence stands in it. Sentences that are not known in between
(names, years, numbering) don't matter.

Normalised means: lower case, letters and digits only, and the many ways to
begin a notice ("This work is released under the terms of the ...") reduced to
"under". Licence texts are often wrapped or stand in comments, so a sentence may
run over several lines, whatever mark each begins with.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.llm.tables import read

#: Sentences of licence texts, as published, by identifier.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights "
    "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to "
    "whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
    "of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.",
    # "This program is free software" stands before these, with a comma or a semicolon inside, by version.
    "gpl-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
    "Free Software Foundation;",
    "lgpl-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
    "by the Free Software Foundation;",
    "2-only": "version 2 of the License.",
    "2-or-later": "either version 2 of the License, or (at your option) any later version.",
    "2.1-only": "version 2.1 of the License.",
    "2.1-or-later": "either version 2.1 of the License, or (at your option) any later version.",
    "3-or-later": "either version 3 of the License, or (at your option) any later version.",
    "gpl-2-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as "
    "published by the Free Software Foundation.",
    "gpl-3-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
    "Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl-3-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
    "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl-3-terms": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published "
    "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "mpl-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
    "alter it and redistribute it freely, subject to the following restrictions:",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    # Titles of whole licence texts.
    "apache-title": "Apache License Version 2.0, January 2004",
    "apache-title-address": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "gpl-2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl-3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl-2.1-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl-3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl-3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "mpl-title": "Mozilla Public License Version 2.0",
    "boost-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "reserved": "All rights reserved.",
}
#: Names of licences in one-line notices, by licence.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License, Version 2.0 (the \"License\")", "Apache-2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPL-2.0", "GPL-2.0-only"],
    "GPL-2.0-or-later": ["GPL-2.0-or-later"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPL-3.0", "GPL-3.0-only"],
    "GPL-3.0-or-later": ["GPL-3.0-or-later"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPL-2.1", "LGPL-2.1-only"],
    "LGPL-2.1-or-later": ["LGPL-2.1-or-later"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL-3.0", "LGPL-3.0-only"],
    "LGPL-3.0-or-later": ["LGPL-3.0-or-later"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL-3.0", "AGPL-3.0-only"],
    "AGPL-3.0-or-later": ["AGPL-3.0-or-later"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL-2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "BSL-1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["CC0 1.0"],
}
#: The sentences that state a licence, in order.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("GPL-2.0", ["gpl-terms", "2-only"]),
    ("GPL-2.0", ["gpl-2-terms"]),
    ("GPL-2.0", ["gpl-2-title"]),
    ("GPL-2.0-or-later", ["gpl-terms", "2-or-later"]),
    ("GPL-3.0", ["gpl-3-title"]),
    ("GPL-3.0-or-later", ["gpl-terms", "3-or-later"]),
    ("GPL-3.0-or-later", ["gpl-3-terms"]),
    ("LGPL-2.1", ["lgpl-terms", "2.1-only"]),
    ("LGPL-2.1", ["lgpl-2.1-title"]),
    ("LGPL-2.1-or-later", ["lgpl-terms", "2.1-or-later"]),
    ("LGPL-3.0", ["lgpl-3-title"]),
    ("LGPL-3.0-or-later", ["lgpl-terms", "3-or-later"]),
    ("LGPL-3.0-or-later", ["lgpl-3-terms"]),
    ("AGPL-3.0", ["agpl-3-title"]),
    ("AGPL-3.0-or-later", ["agpl-3-terms"]),
    ("Apache-2.0", ["apache-title"]),
    ("Apache-2.0", ["apache-title-address"]),
    ("MPL-2.0", ["mpl-terms"]),
    ("MPL-2.0", ["mpl-title"]),
    ("BSL-1.0", ["boost-title"]),
    ("Zlib", ["zlib-grant"]),
    ("Unlicense", ["unlicense"]),
    ("all-rights-reserved", ["reserved"]),
    *[(licence, [f"under {licence}"]) for licence in NAMES],
]

_NOTICE = (
    r"^(?:(?:this|the) \w+ is )?(?:licensed|released|distributed|published|available|made available|spdx license identifier)"
    r"(?: under)?(?: the)?(?: terms of)?(?: the)? "
)


def normalised(sentence: Column) -> Column:
    """A sentence as it is compared."""
    bare = F.trim(F.regexp_replace(F.lower(sentence), r"[^a-z0-9]+", " "))
    return F.regexp_replace(bare, _NOTICE, "under ")


def sentences(text: Column) -> Column:
    """The sentences of a text: they end with a mark before a blank, or with a line without letters and digits.

    Such a line may hold the marks of a comment or a rule. Other line breaks stay inside the sentences.
    """
    return F.split(text, r"(?<=[.:;!?])(?<!-Identifier:)(?<! v\.)\s+|\n[^\p{L}\p{N}\n]*\n\s*")


def _known() -> Column:
    """Identifier of each known sentence, by its normalised form."""
    pairs = list(SENTENCES.items()) + [(f"under {x}", f"Licensed under {name}") for x, names in NAMES.items() for name in names]
    return F.create_map(*[x for identifier, sentence in pairs for x in (normalised(F.lit(sentence)), F.lit(identifier))])


def _identifiers(sentence: Column) -> Column:
    """Identifiers of the known sentences in one of :func:`sentences`, with nulls between.

    It is looked up whole and without its first line, which may be a heading or
    a name. If neither is known, each line is a sentence, unless it is plainly
    broken inside one.
    """
    known = lambda s: F.try_element_at(_known(), normalised(s))
    lines = F.split(F.regexp_replace(sentence, r"(?<=[a-z,])[ \t\r]*\n[^\p{L}\p{N}\n(]*(?=[a-z(])", " "), "\n")
    whole, rest = known(sentence), known(F.regexp_replace(sentence, r"^[^\n]*\n", ""))
    return (
        F.when(~F.contains(sentence, F.lit("\n")) | whole.isNotNull(), F.array(whole))
        .when(rest.isNotNull(), F.array(known(F.substring_index(sentence, "\n", 1)), rest))
        .otherwise(F.transform(lines, known))
    )


def known_sentences(text: Column) -> Column:
    """The known sentences of a text, as an array of (sentence, id): its number from 0, and its identifier.

    Null and empty texts have none.
    """
    numbered = F.transform(sentences(text), lambda s, i: F.transform(_identifiers(s), lambda id: F.struct(i.alias("sentence"), id.alias("id"))))
    return F.filter(F.flatten(numbered), lambda s: s["id"].isNotNull())


def _matches(found: Column) -> Column:
    """Licences whose sequence of identifiers stands in ``found``, by place.

    A statement that is the beginning of a longer one at the same place doesn't count.
    """
    ids = F.transform(found, lambda s: s["id"])

    def places(licence: str, rule: list[str]) -> Column:
        wanted = F.array(*map(F.lit, rule))
        longer = [F.array(*map(F.lit, r)) for _, r in RULES if len(r) > len(rule) and r[: len(rule)] == rule]

        def stands(_, i: Column) -> Column:
            at = lambda sequence, size: F.slice(ids, i + 1, size) == sequence
            return reduce(lambda a, b: a & ~b, [at(x, F.size(x)) for x in longer], at(wanted, len(rule)))

        return F.transform(F.filter(found, stands), lambda s: F.struct(s["sentence"].alias("sentence"), F.lit(licence).alias("licence")))

    return F.array_sort(F.concat(*[places(*rule) for rule in RULES]))


def licences(docs: DataFrame) -> DataFrame:
    """Every licence statement of ``docs``: doc_id, licence, sentence (number of its first sentence, from 0)."""
    known = docs.select("doc_id", known_sentences(F.col("text")).alias("known")).where(F.size("known") > 0)
    return known.select("doc_id", F.explode(_matches(F.col("known"))).alias("found")).select("doc_id", "found.licence", "found.sentence")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements of all documents."""
    return licences(read(spark, data_dir, "documents"))
