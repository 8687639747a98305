"""Licence recognition by sentences and rules.

A text is cut into pieces wherever a sentence may end, and each is normalised.
Notices are wrapped anywhere and hold marks such as ``;`` or ``v.``, so a known
licence sentence may run over several pieces.  Those found become identifiers.  Rules name a licence by the identifiers
that it needs one after another; a sentence that one rule has used counts for no
other, so specific rules come first.  Lines that declare a licence by its SPDX
identifier give that licence.

Everything happens within a document's row.  Only texts that hold one of a few
words are looked at; every known sentence holds one of them.  Null and
empty texts have no licences.  A licence stated several times is listed once
for each statement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.llm import corpus

STATED = r"(this (work|file|project|software|program|library|package) is )?(licensed|released|distributed) under (the )?(terms of the )?"
#: What may follow a licence's name, as in "MIT License - see the LICENSE file for details".
SEE = r"(,?( [-–—]+)? \(?see .*)?"
GRANT = r".*under the terms of the gnu %s as published by the free software foundation,? either version %s of the license.*"

LATER = r"(,? or,? (\(?at your option\)?,? )?(any )?later( version)?|\+)"

#: Common SPDX licence identifiers.
SPDX = [
    "0BSD", "AFL-3.0", "AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-1.1", "Apache-2.0", "Artistic-2.0",
    "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC0-1.0",
    "CDDL-1.0", "EPL-1.0", "EPL-2.0", "EUPL-1.2", "GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0",
    "GPL-3.0-only", "GPL-3.0-or-later", "ISC", "LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0",
    "LGPL-3.0-only", "LGPL-3.0-or-later", "MIT", "MIT-0", "MPL-1.1", "MPL-2.0", "OFL-1.1", "Unlicense", "WTFPL", "Zlib"]
NAME = r"\(*[\w.+-]+\)*"
NAMED = "|".join(sorted((x.lower().replace(".", r"\.") for x in SPDX), key=len, reverse=True))

#: Identifier and pattern of each known sentence, after normalisation.  A space also matches the end of a piece.
SENTENCES = {
    "apache2-short": STATED + r"apache license(,? v(ersion)?\.?)? ?2(\.0)?" + SEE,
    "apache2-notice": r"licensed under the apache license,? version 2(\.0)? \(the license\)",
    "apache2-use": r"you may not use this file except in compliance with the license",
    "apache2-copy": r"you may obtain a copy of the license at.*",
    "mit-short": STATED + r"mit license" + SEE,
    "mit-grant": r"permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.*",
    "mit-notice": r"the above copyright notice and this permission notice( \(including the next paragraph\))? shall be included in all copies or substantial portions of the software",
    "as-is": r"the software is provided as is, without warranty of any kind.*",
    "isc-grant": r"permission to use, copy, modify, and(/or)? distribute this software for any purpose with or without fee is hereby granted.*",
    "bsd-grant": r"redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": r"(\W*1\W*)?redistributions of source code must retain the above copyright notice.*",
    "bsd-binary": r"(\W*2\W*)?redistributions in binary form must reproduce the above copyright notice.*",
    "bsd-endorse": r"(\W*3\W*)?neither the name of [^\t]{1,500}? permission",
    "gpl3-short": STATED + r"gnu general public license,? v(ersion)?\.? ?3(\.0)?" + SEE,
    "gpl2-short": STATED + r"gnu general public license,? v(ersion)?\.? ?2(\.0)?" + SEE,
    "gpl-grant3": GRANT % ("general public license", "3"),
    "gpl-grant2": GRANT % ("general public license", "2"),
    "lgpl-grant3": GRANT % ("lesser general public license", "3"),
    "lgpl-grant21": GRANT % ("lesser general public license", r"2\.1"),
    "lgpl-grant2": GRANT % ("(lesser|library) general public license", "2"),
    "lgpl-short": STATED + r"gnu lesser general public license.*",
    "agpl-grant3": GRANT % ("affero general public license", "3"),
    "agpl-short": STATED + r"gnu affero general public license.*",
    "mpl2-short": r"this source code form is subject to the terms of the mozilla public license, v.*( 2\.0)?",
    "cc-by": STATED + r"(a )?(cc by|creative commons attribution) 4\.0( international)?( license)?" + SEE,
    "cc-by-sa": STATED + r"(a )?(cc by-sa|creative commons attribution-sharealike) 4\.0( international)?( license)?" + SEE,
    "cc-by-nc": STATED + r"(a )?(cc by-nc|creative commons attribution-noncommercial) 4\.0( international)?( license)?" + SEE,
    "apache2-or-mit": STATED + r"(either )?(of )?(the )?(apache license(,? v(ersion)?\.?)? ?2(\.0)? or (the )?mit license|mit license or (the )?"
                      r"apache license(,? v(ersion)?\.?)? ?2(\.0)?)" + SEE,
    "bsd3-short": STATED + r"(bsd[- ]3-clause|3-clause bsd|new bsd|modified bsd)( license)?" + SEE,
    "bsd2-short": STATED + r"(bsd[- ]2-clause|2-clause bsd|simplified bsd)( license)?" + SEE,
    "gpl3-later": f"({STATED})?gnu general public license,? v(ersion)?\\.? ?3(\\.0)?{LATER}{SEE}",
    "gpl2-later": f"({STATED})?gnu general public license,? v(ersion)?\\.? ?2(\\.0)?{LATER}{SEE}",
    "gpl3-letters": STATED + r"(gnu )?gpl[- ]?v?(ersion )?3(\.0)?" + SEE,
    "gpl2-letters": STATED + r"(gnu )?gpl[- ]?v?(ersion )?2(\.0)?" + SEE,
    "gpl2-only": r".*under the terms of (version 2 of )?the gnu general public license(,? version 2)?,? as published by the free software foundation",
    "boost": STATED + r"boost software license,? v(ersion)?\.? ?1\.0" + SEE,
    "eclipse2": r".*under the terms of the eclipse public license,? (- )?(v(ersion)?\.? ?)?2\.0.*",
    "eclipse1": r".*under the terms of the eclipse public license,? (- )?(v(ersion)?\.? ?)?1\.0.*",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    # The licence that such a line names stays behind the identifier.
    "spdx $1": f"(?:spdx-license-identifier:? ?|licen[sc]e:? ?(?=(?:{NAMED})(?![^\n])))({NAME}(?: (?:or|and|with) {NAME})*)[^\n]*",
}

#: Licence and the sentences that state it, in the order in which rules apply.
RULES = [
    ("Apache-2.0", ["apache2-notice", "apache2-use", "apache2-copy"]),
    ("Apache-2.0", ["apache2-notice"]),
    ("Apache-2.0", ["apache2-short"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT-0", ["mit-grant", "as-is"]),
    ("MIT", ["mit-short"]),
    ("Apache-2.0 OR MIT", ["apache2-or-mit"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd3-short"]),
    ("BSD-2-Clause", ["bsd2-short"]),
    ("ISC", ["isc-grant"]),
    ("GPL-3.0", ["gpl3-short"]),
    ("GPL-3.0", ["gpl3-letters"]),
    ("GPL-3.0-or-later", ["gpl-grant3"]),
    ("GPL-3.0-or-later", ["gpl3-later"]),
    ("GPL-2.0", ["gpl2-short"]),
    ("GPL-2.0", ["gpl2-letters"]),
    ("GPL-2.0-only", ["gpl2-only"]),
    ("GPL-2.0-or-later", ["gpl-grant2"]),
    ("GPL-2.0-or-later", ["gpl2-later"]),
    ("LGPL-3.0-or-later", ["lgpl-grant3"]),
    ("LGPL-2.1-or-later", ["lgpl-grant21"]),
    ("LGPL-2.0-or-later", ["lgpl-grant2"]),
    ("LGPL", ["lgpl-short"]),
    ("AGPL-3.0-or-later", ["agpl-grant3"]),
    ("AGPL-3.0", ["agpl-short"]),
    ("MPL-2.0", ["mpl2-short"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("BSL-1.0", ["boost"]),
    ("EPL-2.0", ["eclipse2"]),
    ("EPL-1.0", ["eclipse1"]),
    ("Unlicense", ["unlicense"]),
]

#: Every known sentence holds one of these.
TELLING = r"(?i)licen[sc]e|permission|warranty|redistribution|unencumbered"
#: Sentences may end at a mark before white space, at an empty line, or where a line starts with a capital.
SENTENCE_END = r"(?<=[.!?:;])\s+|\n\s*\n|\n(?=\W*[A-Z])"


def normalised(sentence: Column) -> Column:
    """Lower case, without quotes, comment marks and final marks, and with single spaces."""
    plain = F.regexp_replace(F.lower(sentence), r"[\"'“”‘’`]|(?m)^\s*(//|/\*|\*/|\*|#|<!--|--|;)+|\*/|-->", " ")
    return F.regexp_replace(F.regexp_replace(plain, r"\s+", " "), r"^ | ?[.!?:;]* ?$|(?<=\() | (?=[,)])", "")


def known_sentences(text: Column) -> Column:
    """The known sentences of a text in order: ``place`` among all pieces, and identifier."""
    marked = F.array_join(F.transform(F.split(text, SENTENCE_END), normalised), "\n")
    for name, pattern in SENTENCES.items():
        # Normalised text has no tabs, so that one marks what was found.
        marked = F.regexp_replace(marked, f"(?<![^\n])(?:{pattern.replace(' ', '[ \n]')})(?![^\n])", f"\t{name}")
    pieces = F.transform(F.split(marked, "\n"), lambda s, i: F.struct(i.alias("place"), s.alias("sentence")))
    found = F.filter(pieces, lambda s: s["sentence"].startswith("\t"))
    return F.when(text.rlike(TELLING), F.transform(found, lambda s: F.struct(
        s["place"].alias("place"), F.substring(s["sentence"], 2, 100).alias("sentence"))))


def stated_licenses(sentences: Column) -> Column:
    """Licences that the rules find in a sequence of identifiers, each rule using up the sentences it matches.

    Those named by SPDX identifiers follow; unknown ones stay as they are written, in lower case.
    """
    rules = F.array(*(F.struct(F.lit(name).alias("license"), F.lit("".join(f"<{x}>" for x in needed)).alias("needed"))
                      for name, needed in RULES))
    sequence = F.array_join(F.transform(sentences, lambda x: F.concat(F.lit("<"), x, F.lit(">"))), "")
    start = F.struct(sequence.alias("rest"), F.array().cast("array<string>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        # A mark stays, so that the sentences on either side don't become neighbours.
        rest = F.replace(state["rest"], rule["needed"], F.lit("|"))
        times = ((F.length(state["rest"]) - F.length(rest)) / (F.length(rule["needed"]) - 1)).cast("int")
        return F.struct(rest.alias("rest"), F.concat(state["found"], F.array_repeat(rule["license"], times)).alias("found"))

    named = F.flatten(F.transform(F.filter(sentences, lambda x: x.startswith("spdx ")), lambda x: F.split(
        F.trim(F.regexp_replace(F.substring(x, 6, 100), "[()]", "")), " (?:or|and|with) ")))
    written = F.create_map(*(F.lit(x) for name in SPDX for x in (name.lower(), name)))
    return F.concat(F.aggregate(rules, start, apply)["found"], F.transform(named, lambda x: F.coalesce(written[x], x)))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences stated in every document, and the licence sentences they rest on."""
    none = F.array().cast("array<struct<place:int,sentence:string>>")
    found = corpus.documents(spark, tables_dir).select(
        "doc_id", F.coalesce(known_sentences(F.col("text")), none).alias("sentences"))
    return found.select("doc_id", F.when(F.size("sentences") > 0, stated_licenses(F.col("sentences.sentence"))).otherwise(
        F.array().cast("array<string>")).alias("licenses"), "sentences")
