"""Find licenses named in texts with ordered signature rules.

Texts are reduced to lower-case words joined by single blanks, so rules need not care about
case, punctuation or line breaks. Each license contributes rules for its SPDX tag, its web
address, a grant ("released under ...") and its bare name. Written out besides are usual
notices, abbreviations, sentences of license texts and names without a version. A rule runs only on texts that
hold its keyword. Rules are ordered: where the words of a detection lie within those of
one of the same or a higher rank, it is dropped.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from productmaster.llm.corpus import read_table, split_words

#: Phrases that always count, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: SPDX identifier; the name as a pattern over words; words of the web address; the keyword of the name.
LICENSES = [
    ("0BSD", r"(?:zero clause bsd|bsd zero clause|0bsd)(?: license)?", "opensource org licenses 0bsd", "bsd"),
    ("AFL-3.0", r"academic free license(?: v| version)? ?3 0", "opensource org licenses afl 3 0", "academic free"),
    ("AGPL-3.0", r"(?:gnu )?affero general public license(?: as published by the free software foundation)?(?: v| version)? ?3", "gnu org licenses agpl", "affero"),
    ("Apache-1.1", r"apache(?: software)? license(?: v| version)? ?1 1", "apache org licenses license 1 1", "apache"),
    ("Apache-2.0", r"apache(?: software)? license(?: v| version)? ?2(?: 0)?", "apache org licenses license 2 0", "apache"),
    ("APSL-2.0", r"apple public source license(?: v| version)? ?2", "opensource apple com apsl", "apple public"),
    ("Artistic-1.0", r"artistic license(?: v| version)? ?1 0", "opensource org licenses artistic license 1 0", "artistic"),
    ("Artistic-2.0", r"artistic license(?: v| version)? ?2 0", "opensource org licenses artistic license 2 0", "artistic"),
    ("BlueOak-1.0.0", r"blue oak model license(?: v| version)?(?: 1 0 0)?", "blueoakcouncil org license 1 0 0", "blue oak"),
    ("BSD-2-Clause", r"(?:simplified bsd|freebsd|2 clause bsd|bsd 2 clause|two clause bsd)(?: license)?", "opensource org licenses bsd 2 clause", "bsd"),
    ("BSD-3-Clause", r"(?:new bsd|modified bsd|3 clause bsd|bsd 3 clause|three clause bsd)(?: license)?", "opensource org licenses bsd 3 clause", "bsd"),
    ("BSD-4-Clause", r"(?:original bsd|4 clause bsd|bsd 4 clause|four clause bsd)(?: license)?", "spdx org licenses bsd 4 clause", "bsd"),
    ("BSL-1.0", r"boost software license(?: v| version)?(?: 1 0)?", "boost org license 1 0", "boost software"),
    ("BUSL-1.1", r"business source license(?: v| version)?(?: 1 1)?", "mariadb com bsl11", "business source"),
    ("CC-BY-3.0", r"(?:cc by|creative commons attribution) 3 0(?: unported)?", "creativecommons org licenses by 3 0", "3 0"),
    ("CC-BY-4.0", r"(?:cc by|creative commons attribution) 4 0(?: international)?", "creativecommons org licenses by 4 0", "4 0"),
    ("CC-BY-SA-3.0", r"(?:cc by sa|creative commons attribution share ?alike) 3 0(?: unported)?", "creativecommons org licenses by sa 3 0", "3 0"),
    ("CC-BY-SA-4.0", r"(?:cc by sa|creative commons attribution share ?alike) 4 0(?: international)?", "creativecommons org licenses by sa 4 0", "4 0"),
    ("CC-BY-NC-3.0", r"(?:cc by nc|creative commons attribution non ?commercial) 3 0(?: unported)?", "creativecommons org licenses by nc 3 0", "3 0"),
    ("CC-BY-NC-4.0", r"(?:cc by nc|creative commons attribution non ?commercial) 4 0(?: international)?", "creativecommons org licenses by nc 4 0", "4 0"),
    ("CC-BY-ND-4.0", r"(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s) 4 0(?: international)?", "creativecommons org licenses by nd 4 0", "4 0"),
    ("CC-BY-NC-SA-4.0", r"(?:cc by nc sa|creative commons attribution non ?commercial share ?alike) 4 0(?: international)?", "creativecommons org licenses by nc sa 4 0", "4 0"),
    ("CC-BY-NC-ND-4.0", r"(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s) 4 0(?: international)?", "creativecommons org licenses by nc nd 4 0", "4 0"),
    ("CC0-1.0", r"(?:cc0|creative commons zero)(?: 1 0)?(?: universal)?", "creativecommons org publicdomain zero 1 0", "c"),
    ("CDDL-1.0", r"common development and distribution license(?: v| version)?(?: 1 0)?", "opensource org licenses cddl 1 0", "common development"),
    ("CECILL-2.1", r"cecill(?: free software)?(?: license)?(?: v| version)? ?2 1", "cecill info licences licence cecill v2 1", "cecill"),
    ("CPL-1.0", r"common public license(?: v| version)?(?: 1 0)?", "opensource org licenses cpl1 0", "common public"),
    ("ECL-2.0", r"educational community license(?: v| version)?(?: 2 0)?", "opensource org licenses ecl 2 0", "educational community"),
    ("Elastic-2.0", r"elastic license(?: v| version)? ?2(?: 0)?", "elastic co licensing elastic license", "elastic license"),
    ("EPL-1.0", r"eclipse public license(?: v| version)? ?1 0", "eclipse org legal epl v10", "eclipse"),
    ("EPL-2.0", r"eclipse public license(?: v| version)? ?2 0", "eclipse org legal epl 2 0", "eclipse"),
    ("EUPL-1.2", r"european union public licen[cs]e(?: v| version)?(?: 1 2)?", "joinup ec europa eu software page eupl", "european union public"),
    ("GFDL-1.3", r"gnu free documentation license(?: v| version)?(?: 1 3)?", "gnu org licenses fdl", "free documentation"),
    ("GPL-1.0", r"(?:gnu )?general public license(?: v| version)? ?1", "gnu org licenses old licenses gpl 1 0", "general public"),
    ("GPL-2.0", r"(?:gnu )?general public license(?: v| version)? ?2", "gnu org licenses old licenses gpl 2 0", "general public"),
    ("GPL-3.0", r"(?:gnu )?general public license(?: v| version)? ?3", "gnu org licenses gpl 3 0", "general public"),
    ("HPND", r"historical permission notice and disclaimer", "opensource org licenses hpnd", "historical permission"),
    ("ISC", r"isc license", "opensource org licenses isc", "isc license"),
    ("JSON", r"json license", "json org license", "json license"),
    ("LGPL-2.1", r"(?:gnu )?(?:lesser|library) general public license(?: v| version)? ?2(?: 1)?", "gnu org licenses old licenses lgpl 2 1", "general public"),
    ("LGPL-3.0", r"(?:gnu )?lesser general public license(?: v| version)? ?3", "gnu org licenses lgpl 3 0", "general public"),
    ("LPPL-1.3c", r"latex project public license(?: v| version)?(?: 1 3c)?", "latex project org lppl", "latex project"),
    ("MIT", r"(?:mit|expat|mit x11) license", "opensource org licenses mit", "license"),
    ("MIT-0", r"mit no attribution(?: license)?", "opensource org licenses mit 0", "no attribution"),
    ("MPL-1.1", r"mozilla public license(?: v| version)? ?1 1", "mozilla org mpl 1 1", "mozilla"),
    ("MPL-2.0", r"mozilla public license(?: v| version)? ?2 0", "mozilla org mpl 2 0", "mozilla"),
    ("MS-PL", r"microsoft public license", "opensource org licenses ms pl", "microsoft public"),
    ("MS-RL", r"microsoft reciprocal license", "opensource org licenses ms rl", "microsoft reciprocal"),
    ("MulanPSL-2.0", r"mulan (?:permissive software license|psl)(?: v| version)? ?2", "license coscl org cn mulanpsl2", "mulan"),
    ("NCSA", r"university of illinois(?: ncsa)? open source license", "opensource org licenses ncsa", "illinois"),
    ("ODbL-1.0", r"open (?:data commons open )?database license(?: v| version)?(?: 1 0)?", "opendatacommons org licenses odbl", "database license"),
    ("OFL-1.1", r"sil open font license(?: v| version)?(?: 1 1)?", "scripts sil org ofl", "open font"),
    ("OpenSSL", r"openssl license", "openssl org source license", "openssl"),
    ("OSL-3.0", r"open software license(?: v| version)? ?3 0", "opensource org licenses osl 3 0", "open software"),
    ("PHP-3.01", r"php license(?: v| version)?(?: 3 01)?", "php net license 3 01", "php license"),
    ("PostgreSQL", r"postgresql licen[cs]e", "opensource org licenses postgresql", "postgresql"),
    ("PSF-2.0", r"python software foundation license(?: v| version)?(?: 2)?", "docs python org 3 license", "python software"),
    ("SSPL-1.0", r"server side public license(?: v| version)?(?: 1)?", "mongodb com licensing server side public license", "server side"),
    ("Unlicense", r"(?:the )?unlicense", "unlicense org", "unlicense"),
    ("UPL-1.0", r"universal permissive license(?: v| version)?(?: 1 0)?", "opensource org licenses upl", "universal permissive"),
    ("Vim", r"vim license", "vimhelp org uganda", "vim license"),
    ("W3C", r"w3c software(?: and document)?(?: notice and)? license", "w3 org consortium legal copyright software", "w3c"),
    ("WTFPL", r"do what the f\S* you want to public license", "wtfpl net", "do what the"),
    ("Zlib", r"zlib(?: libpng)? license", "zlib net zlib license", "zlib"),
    ("ZPL-2.1", r"zope public license(?: v| version)?(?: 2 1)?", "opensource org licenses zpl 2 1", "zope"),
]

#: Signatures written out one by one: rank, label, keyword and pattern over words.
SIGNATURES = [
    # Notices of the GNU licenses, which name the version after the publisher.
    (1, "gpl-1.0", "free software foundation", r"(?:gnu )?general public license(?: as)? published by the free software foundation(?: inc)?(?: either)? version 1"),
    (1, "gpl-2.0", "free software foundation", r"(?:gnu )?general public license(?: as)? published by the free software foundation(?: inc)?(?: either)? version 2"),
    (1, "gpl-3.0", "free software foundation", r"(?:gnu )?general public license(?: as)? published by the free software foundation(?: inc)?(?: either)? version 3"),
    (1, "lgpl-2.0", "free software foundation", r"(?:gnu )?(?:lesser|library) general public license(?: as)? published by the free software foundation(?: inc)?(?: either)? version 2(?! 1)"),
    (1, "lgpl-2.1", "free software foundation", r"(?:gnu )?(?:lesser|library) general public license(?: as)? published by the free software foundation(?: inc)?(?: either)? version 2 1"),
    (1, "lgpl-3.0", "free software foundation", r"(?:gnu )?lesser general public license(?: as)? published by the free software foundation(?: inc)?(?: either)? version 3"),
    (1, "agpl-3.0", "free software foundation", r"(?:gnu )?affero general public license(?: as)? published by the free software foundation(?: inc)?(?: either)? version 3"),
    (1, "gfdl-1.3", "free documentation", r"gnu free documentation license version 1 3"),
    (1, "gpl-2.0", "general public", r"version 2 of the gnu general public license"),
    (1, "gpl-3.0", "general public", r"version 3 of the gnu general public license"),
    # Abbreviations with a version.
    (2, "gpl-2.0", "gpl", r"(?:gnu )?gpl ?(?:v|version)? ?2(?: 0)?"),
    (2, "gpl-3.0", "gpl", r"(?:gnu )?gpl ?(?:v|version)? ?3(?: 0)?"),
    (2, "lgpl-2.1", "lgpl", r"(?:gnu )?lgpl ?(?:v|version)? ?2 1"),
    (2, "lgpl-3.0", "lgpl", r"(?:gnu )?lgpl ?(?:v|version)? ?3(?: 0)?"),
    (2, "agpl-3.0", "agpl", r"(?:gnu )?agpl ?(?:v|version)? ?3(?: 0)?"),
    (2, "mpl-1.1", "mpl", r"mpl ?(?:v|version)? ?1 1"),
    (2, "mpl-2.0", "mpl", r"mpl ?(?:v|version)? ?2(?: 0)?"),
    (2, "epl-1.0", "epl", r"epl ?(?:v|version)? ?1(?: 0)?"),
    (2, "epl-2.0", "epl", r"epl ?(?:v|version)? ?2(?: 0)?"),
    (2, "apache-2.0", "asl", r"asl ?(?:v|version)? ?2(?: 0)?"),
    (2, "cddl-1.0", "cddl", r"cddl ?(?:v|version)? ?1(?: 0)?"),
    (2, "eupl-1.2", "eupl", r"eupl ?(?:v|version)? ?1 2"),
    (2, "sspl-1.0", "sspl", r"sspl ?(?:v|version)? ?1(?: 0)?"),
    (2, "gfdl-1.3", "gfdl", r"(?:gnu )?gfdl ?(?:v|version)? ?1 3"),
    # Sentences of the licenses themselves.
    (1, "mit", "permission is hereby granted free of charge", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files(?: the software)?(?: to deal in the software without restriction)?"),
    (1, "ncsa", "permission is hereby granted free of charge", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software without restriction"),
    (1, "bsl-1.0", "permission is hereby granted free of charge", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    (1, "ofl-1.1", "permission is hereby granted free of charge", r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    (1, "json", "good not evil", r"the software shall be used for good not evil"),
    (1, "bsd-3-clause", "endorse or promote", r"neither the names? of (?:\S+ ){1,20}?may be used to endorse or promote products"),
    (1, "bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    (1, "isc", "with or without fee", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided"),
    (1, "0bsd", "with or without fee", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software"),
    (1, "postgresql", "written agreement", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    (1, "hpnd", "and without fee", r"permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted"),
    (1, "unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    (1, "zlib", "must not be misrepresented", r"the origin of this software must not be misrepresented"),
    (1, "gpl-2.0", "take away your freedom", r"the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public license"),
    (1, "gpl-3.0", "free copyleft license", r"the gnu general public license is a free copyleft license for software and other kinds of works"),
    (1, "agpl-3.0", "free copyleft license", r"the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    (1, "lgpl-2.1", "specially designated", r"this license the lesser general public license applies to some specially designated software packages"),
    (1, "lgpl-3.0", "incorporates the terms", r"this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license"),
    (1, "openssl", "openssl toolkit", r"this product includes software developed by the openssl project for use in the openssl toolkit"),
    (1, "php-3.01", "php software", r"this product includes php software freely available from"),
    (1, "psf-2.0", "psf is making", r"psf is making python(?: \S+){0,4} available to licensee on an as is basis"),
    (1, "elastic-2.0", "managed service", r"you may not provide the software to third parties as a hosted or managed service"),
    (1, "vim", "copies of vim", r"there are no restrictions on distributing unmodified copies of vim"),
    # What several licenses share, and names without a version: only where nothing above says more.
    (3, "mit", "permission is hereby granted free of charge", r"permission is hereby granted free of charge"),
    (3, "bsd", "source and binary forms", r"redistribution and use in source and binary forms"),
    (3, "gpl", "general public", r"(?<!lesser )(?<!library )(?<!affero )(?:gnu )?general public license"),
    (3, "gpl", "gpl", r"(?:gnu )?gpl"),
    (3, "lgpl", "general public", r"(?:gnu )?(?:lesser|library) general public license"),
    (3, "lgpl", "lgpl", r"(?:gnu )?lgpl"),
    (3, "agpl", "affero", r"(?:gnu )?affero general public license"),
    (3, "agpl", "agpl", r"(?:gnu )?agpl"),
    (3, "apache", "apache", r"apache(?: software)? license"),
    (3, "bsd", "bsd", r"bsd(?: style)? licen[cs]e"),
    (3, "mpl", "mozilla", r"mozilla public license"),
    (3, "epl", "eclipse", r"eclipse public license"),
    (3, "artistic", "artistic", r"artistic license"),
    (3, "afl", "academic free", r"academic free license"),
    (3, "osl", "open software", r"open software license"),
    (3, "cecill", "cecill", r"cecill(?: license)?"),
    (3, "cc-by-sa", "by sa", r"cc by sa"),
    (3, "cc-by-nc", "by nc", r"cc by nc"),
    (3, "cc-by-nd", "by nd", r"cc by nd"),
    (3, "cc-by-nc-sa", "by nc sa", r"cc by nc sa"),
    (3, "cc-by-nc-nd", "by nc nd", r"cc by nc nd"),
]
#: How sure a signature of each rank is.
CONFIDENCE = {1: 0.95, 2: 0.7, 3: 0.6}

GRANT = r"(?:licensed|released|distributed|published|available|covered|provided) (?:under|by) (?:the )?(?:terms of )?(?:the )?"
BASE_CONFIDENCE = 0.8


class Rule(NamedTuple):
    """A signature: lower ``rank`` wins; ``keyword`` must occur in a text for ``pattern`` to run."""

    rank: int
    label: str
    keyword: bytes
    pattern: re.Pattern
    confidence: float


class Detection(NamedTuple):
    """Words ``first`` to ``last`` of a text, counted from 0, name the license ``label``."""

    first: int
    last: int
    label: str
    confidence: float


@functools.cache
def rules() -> list[Rule]:
    """All rules in their order: tags, then grants, addresses and sentences, then bare names, then names without a version."""

    def rule(rank: int, label: str, keyword: str, pattern: str, confidence: float) -> Rule:
        return Rule(rank, label, keyword.encode(), re.compile(f"(?<= ){pattern}(?= )".encode()), confidence)

    made = []
    for spdx, name, address, keyword in LICENSES:
        label, words = spdx.lower(), re.sub("[-.]", " ", spdx.lower())
        made += [
            rule(0, label, "spdx license identifier", f"spdx license identifier {words}(?: only| or later)?", 0.99),
            rule(1, label, address, f"(?:www )?{address}", 0.9),
            rule(1, label, keyword, GRANT + name, 0.95),
            rule(2, label, keyword, name, 0.7),
        ]
    made += [rule(rank, label, keyword, f"(?:{pattern})", CONFIDENCE[rank]) for rank, label, keyword, pattern in SIGNATURES]
    return sorted(made, key=lambda r: r.rank)


def detect(text: bytes | None) -> tuple[int, list[Detection], list[Detection]]:
    """The number of words, all places of the base phrases, and the licenses the rules find."""
    words = split_words(text)
    joined = b" " + b" ".join(words) + b" "

    base = [
        (m.start() + 1, m.end(), label)
        for phrase, label in PHRASES.items()
        if (sought := f" {phrase} ".encode()) in joined
        for m in re.finditer(sought[:-1] + b"(?= )", joined)
    ]
    found = [(m.start(), m.end(), rule) for rule in rules() if rule.keyword in joined for m in rule.pattern.finditer(joined)]
    if not base and not found:
        return len(words), [], []
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)

    def placed(spans: list[tuple], label: Callable, confidence: Callable) -> list[Detection]:
        first = np.searchsorted(blanks, [s[0] for s in spans]) - 1
        last = np.searchsorted(blanks, [s[1] for s in spans]) - 1
        return [Detection(int(a), int(b), label(s[2]), confidence(s[2])) for a, b, s in zip(first, last, spans)]

    return (
        len(words),
        placed(base, lambda name: name, lambda name: BASE_CONFIDENCE),
        placed(uncontained(found), lambda rule: rule.label, lambda rule: rule.confidence),
    )


def uncontained(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """The (start, end, rule) spans that lie in no other of the same or a higher rank, in the order of their ranks.

    Of equal spans of one rank the first stays. For each rank one sweep over the spans by
    start suffices: a span lies in an earlier one if any of those reaches its end.
    """
    kept = []
    for rank in sorted({rule.rank for _, _, rule in found}):
        reach = -1
        for start, end, rule in sorted((s for s in found if s[2].rank <= rank), key=lambda s: (s[0], -s[1], s[2].rank)):
            if rule.rank == rank and end > reach:
                kept.append((start, end, rule))
            reach = max(reach, end)
    return kept


DETECTIONS = "array<struct<first:long,last:long,label:string,confidence:double>>"


def license_detections(text: Column) -> Column:
    """A struct of n_words, base and found; the latter list first and last word, label and confidence.

    Null texts are empty. Whole texts are searched, whatever their length.
    """

    @F.pandas_udf(f"n_words long, base {DETECTIONS}, found {DETECTIONS}")
    def detections(texts: pd.Series) -> pd.DataFrame:
        rows = [(n, [d._asdict() for d in base], [d._asdict() for d in found]) for n, base, found in map(detect, texts)]
        return pd.DataFrame(rows, columns=["n_words", "base", "found"])

    return detections(text.cast("binary"))


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: places of the base phrases, the licenses named, and the best confidence."""
    docs = read_table(spark, root, "documents").select("doc_id", license_detections(F.col("text")).alias("d"))

    def labels(rows: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(rows["label"])), ",")

    return docs.select(
        "doc_id",
        "d.n_words",
        F.size("d.base").cast("long").alias("n_base"),
        F.array_min("d.base.first").alias("first_word"),
        F.array_max("d.base.first").alias("last_word"),
        labels(F.col("d.base")).alias("base_labels"),
        labels(F.concat("d.base", "d.found")).alias("labels"),
        F.coalesce(F.array_max(F.concat("d.base.confidence", "d.found.confidence")), F.lit(0.0)).alias("score"),
    )
