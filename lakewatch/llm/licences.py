"""Recognise licences by their sentences.

A text is cut into sentences, each sentence is normalised and looked up among known licence
sentences, and the resulting sequence of identifiers is matched against licence rules. Notices such
as "this project is licensed under the MIT License" vary too much for that; the licences that they
name are read from them. Everything is built-in Spark expressions over one scan, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known sentences of public licence texts and notices: lower case, words and numbers only.
SENTENCES = {
    "mit-name": "released under the mit license",
    "mit-name-2": "licensed under the mit license",
    "mit-title": "the mit license",
    "mit-title-2": "the mit license mit",
    "mit-title-3": "mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "apache-name": "licensed under the apache license version 2.0",
    "apache-grant": "licensed under the apache license version 2.0 the license",
    "apache-use": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at http www.apache.org licenses license 2.0",
    "gpl3-name": "this work is licensed under the gnu general public license version 3",
    "gpl3-name-2": "licensed under the gnu general public license version 3",
    "gpl2-name": "licensed under the gnu general public license version 2",
    "gpl3-later": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl2-later": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl-receive": "you should have received a copy of the gnu general public license along with this program",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-name": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "mpl2-name": "this source code form is subject to the terms of the mozilla public license v. 2.0",
    "cc-by-name": "licensed under cc by 4.0",
    "cc-by-sa-name": "licensed under cc by sa 4.0",
    "cc-by-nc-name": "licensed under cc by nc 4.0",
    "cc-by-nd-name": "licensed under cc by nd 4.0",
    "cc-by-nc-sa-name": "licensed under cc by nc sa 4.0",
    "cc-by-full": "this work is licensed under a creative commons attribution 4.0 international license",
    "cc-by-sa-full": "this work is licensed under a creative commons attribution sharealike 4.0 international license",
    "cc-by-nc-full": "this work is licensed under a creative commons attribution noncommercial 4.0 international license",
}

# Licence rules, longest first: the sentences that must follow each other, and the licence.
RULES = [
    (["bsd-grant", "bsd-source", "bsd-binary", "bsd-name"], "BSD-3-Clause"),
    (["bsd-grant", "bsd-source", "bsd-binary"], "BSD-2-Clause"),
    (["apache-grant", "apache-use", "apache-copy"], "Apache-2.0"),
    (["mit-grant", "mit-notice"], "MIT"),
    (["gpl3-later", "gpl-receive"], "GPL-3.0-or-later"),
    (["gpl2-later", "gpl-receive"], "GPL-2.0-or-later"),
    (["gpl3-later"], "GPL-3.0-or-later"),
    (["gpl2-later"], "GPL-2.0-or-later"),
    (["apache-grant", "apache-use"], "Apache-2.0"),
    (["apache-grant"], "Apache-2.0"),
    (["apache-name"], "Apache-2.0"),
    (["mit-name"], "MIT"),
    (["mit-name-2"], "MIT"),
    (["mit-title"], "MIT"),
    (["mit-title-2"], "MIT"),
    (["mit-title-3"], "MIT"),
    (["unlicense-grant"], "Unlicense"),
    (["isc-grant"], "ISC"),
    (["gpl3-name"], "GPL-3.0-only"),
    (["gpl3-name-2"], "GPL-3.0-only"),
    (["gpl2-name"], "GPL-2.0-only"),
    (["mpl2-name"], "MPL-2.0"),
    (["cc-by-name"], "CC-BY-4.0"),
    (["cc-by-full"], "CC-BY-4.0"),
    (["cc-by-sa-name"], "CC-BY-SA-4.0"),
    (["cc-by-sa-full"], "CC-BY-SA-4.0"),
    (["cc-by-nc-name"], "CC-BY-NC-4.0"),
    (["cc-by-nc-full"], "CC-BY-NC-4.0"),
    (["cc-by-nd-name"], "CC-BY-ND-4.0"),
    (["cc-by-nc-sa-name"], "CC-BY-NC-SA-4.0"),
]

_VERSION = r"(?: licen[sc]e)?,? ?(?:version |v\.? ?)?"
_NOT_ALIKE = r"\b(?! (?:style|like|type)\b)"


def _gnu_names() -> list[tuple[str, str]]:
    out = []
    for family, name, versions, unversioned in (
        ("AGPL", r"\b(?:gnu )?(?:affero general public licen[sc]e|agpl)(?: agpl)?", ("3.0",), "AGPL-3.0-or-later"),
        ("LGPL", r"\b(?:gnu )?(?:(?:lesser|library) general public licen[sc]e|lgpl)(?: lgpl)?", ("2.1", "2.0", "3.0"), "LGPL-2.0-or-later"),
        ("GPL", r"\b(?:gnu )?(?:general public licen[sc]e|gpl)(?: gpl)?", ("1.0", "2.0", "3.0"), "GPL-1.0-or-later"),
    ):
        published = "(?: as published by the free software foundation)?"
        for version in versions:
            number = version.replace(".0", r"(?:\.0)?").replace("2.1", r"2\.1") + r"(?!\.?[0-9])"
            one = f"{name}{published}(?: either)?{_VERSION}{number}{published}(?: of the licen[sc]e)?"
            out.append((one + r" or (?:at your option )?(?:any )?(?:later|newer|higher)\b(?: versions?)?", f"{family}-{version}-or-later"))
            out.append((one, f"{family}-{version}-only"))
        out.append((rf"{name}\b(?!{_VERSION}[0-9]|{published} either)", unversioned))  # then any version may be chosen
    return out


def _creative_commons_names() -> list[tuple[str, str]]:
    nc, sa, nd = " (?:nc|non ?commercial)", " (?:sa|share ?alike)", " (?:nd|no ?deriv(?:ative)?s?(?: works)?)"
    kinds = {"BY-NC-SA": nc + sa, "BY-NC-ND": nc + nd, "BY-NC": nc, "BY-SA": sa, "BY-ND": nd, "BY": ""}
    start = r"\b(?:creative commons|cc)(?: cc)? (?:by|attribution)"
    return [(rf"{start}{words}{_VERSION}([1-4]\.[05])\b", f"CC-{kind}-$1") for kind, words in kinds.items()]


# How notices name a licence, and the licence. Names are lower case and licences are not, so what one
# pattern has put in is no match for the next.
NAMES = [
    *_gnu_names(),
    *_creative_commons_names(),
    (r"\b(?:creative commons )?(?:cc0|zero)\b(?: 1\.0)?(?: universal)?", "CC0-1.0"),
    (r"\bmit (?:0|no attribution)\b", "MIT-0"),
    (r"\b(?:mit|expat)" + _NOT_ALIKE, "MIT"),
    (r"\bisc" + _NOT_ALIKE, "ISC"),
    (r"\b(?:0bsd|(?:0|zero) clause bsd|bsd (?:0|zero) clause)\b", "0BSD"),
    (r"\b(?:(?:3|three) clause bsd|(?:new|modified|revised) bsd|bsd (?:3|three) clause)\b", "BSD-3-Clause"),
    (r"\b(?:(?:2|two) clause bsd|simplified bsd|bsd (?:2|two) clause)\b", "BSD-2-Clause"),
    (rf"\bapache(?: software)?{_VERSION}2(?:\.0)?(?!\.?[0-9])", "Apache-2.0"),
    (rf"\bapache(?: software)? licen[sc]e\b(?!{_VERSION}[0-9])", "Apache-2.0"),
    (rf"\b(?:mozilla public licen[sc]e|mpl)(?: mpl)?{_VERSION}2(?:\.0)?(?!\.?[0-9])", "MPL-2.0"),
    (rf"\b(?:mozilla public licen[sc]e|mpl)(?: mpl)?{_VERSION}1\.1\b", "MPL-1.1"),
    (rf"\b(?:eclipse public licen[sc]e|epl)(?: epl)?{_VERSION}([12]\.0)\b", "EPL-$1"),
    (r"\bunlicense\b", "Unlicense"),
    (r"\bzlib" + _NOT_ALIKE, "Zlib"),
    (r"\bboost software licen[sc]e\b", "BSL-1.0"),
]

# What a notice says before the licences' names, and the words that may stand between them.
_GRANTED = (
    r"(?<!\b(?:not|never|longer) )(?<!\b(?:not|never) be )\b(?:(?:licen[sc]ed|released|distributed|available|published|provided|offered|covered)(?: to you)?"
    r"|licen[sc]es this \w+ to you|modify it) under"
)
_BETWEEN = r"(?: (?:the|a|an|terms|conditions|and|or|of|either|both|licen[sc]es?|at|your|option|choice|following|open|source|dual))*"
_WAIVED = r"(?<!\bnot )\bwaived all copyright and related or neighbou?ring rights"

# Every known sentence holds one of these, so texts without them or a notice need no cutting.
HINTS = ("licen", "permission", "copyright", "redistribut", "public domain")
_RAW_NOTICE = r"(?:released|distributed|available|published|provided|offered|covered|modify\W+it)\W+under\b"

# A sentence ends at its punctuation, at an empty line, or where a line opens a new statement. The
# colons and semicolons inside "free software: you can redistribute it ...; either version" end none,
# nor does "v." before a number.
_ENDS = (
    r"(?<=[.!?])(?<!\b[vV]\.)\s+|(?<=[;:])\s+(?!\W*(?i:you can|either)\b)|\n[\s#*/]*\n"
    r"|(?<!\b(?:not|never|longer))\n(?=\W*(?i:licensed|released|this (?:work|program|source)|permission (?:is|to)|redistributions? (?:and|of|in)|copyright(?= *[(©0-9]))\b)"
    r"|\n(?=\W*(?i:the mit license)\b[^\w\n]*(?:(?i:mit)\b[^\w\n]*)?(?:\n|$))"
)


def normalised_sentence(sentence: Column) -> Column:
    """Lower case, with letters, digits and inner full stops kept and all else as single spaces."""
    plain = F.regexp_replace(F.lower(sentence), r"(?<=[0-9])\+", " or later")
    plain = F.regexp_replace(plain, r"[^a-z0-9.]+", " ")
    plain = F.regexp_replace(plain, r"^[ .]+|[ .]+$|^[0-9]+\. | \.(?= )", "")
    return F.regexp_replace(plain, "^neither the name of .+ nor the names of its contributors", "neither the name of the copyright holder nor the names of its contributors")


def named_licences(sentence: Column) -> Column:
    """The licences under which a normalised sentence says that something is given."""
    named = F.regexp_replace(sentence, f"^.*{_WAIVED}", "released under cc0")
    for name, licence in NAMES:
        named = F.regexp_replace(named, name, f"<{licence}>")
    run = F.regexp_extract(named, f"{_GRANTED}((?:{_BETWEEN} <[^>]+>)+)", 1)
    return F.regexp_extract_all(run, F.lit("<([^>]+)>"), F.lit(1))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Add ``licence_sentences`` and ``licences`` to every row of ``docs``.

    ``licence_sentences`` has the known sentences' names and the licences named by notices, in text
    order; ``licences`` has those licences and the ones whose rules match a run of sentences, each
    once. A sentence serves the first rule in ``RULES`` order that takes it. Null and empty texts and texts without a licence get empty arrays. Only ``text``
    is read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    low = F.lower(text)
    hinted = low.rlike(_RAW_NOTICE)
    for hint in HINTS:
        hinted = hinted | low.contains(hint)
    names = F.array(*map(F.lit, SENTENCES))
    known = F.array(*map(F.lit, SENTENCES.values()))
    nothing = F.array().cast("array<string>")

    def identified(sentence: Column) -> Column:
        place = F.array_position(known, sentence).cast("int")
        notice = sentence.rlike(f"{_GRANTED}|{_WAIVED}")
        return F.when(place > 0, F.array(F.get(names, place - 1))).when(notice, named_licences(sentence)).otherwise(nothing)

    sentences = F.flatten(F.transform(F.transform(F.split(text, _ENDS), normalised_sentence), identified))
    found = docs.drop("licence_sentences", "licences").withColumn(
        "licence_sentences", F.when(hinted, sentences).otherwise(nothing)
    )
    # Sentence names as |a||b||c|; a rule's match is replaced by its licence in angle brackets.
    sequence = F.concat(F.lit("|"), F.array_join("licence_sentences", "||"), F.lit("|"))
    for wanted, licence in RULES:
        sequence = F.replace(sequence, F.lit(f"|{'||'.join(wanted)}|"), F.lit(f"<{licence}>"))
    sequence = F.regexp_replace(sequence, r"\|([A-Z0-9][^|]*)\|", "<$1>")
    matched = F.array_distinct(F.regexp_extract_all(sequence, F.lit("<([^>]+)>"), F.lit(1)))
    return found.withColumn("licences", F.when(F.size("licence_sentences") > 0, matched).otherwise(nothing))
