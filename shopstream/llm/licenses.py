"""Recognising software and content licences by their sentences.

A licence notice is made of well-known sentences that vary in spacing, case and
punctuation. Each sentence of a text is normalised and looked up among the known
ones, which gives it an identifier. Ordered rules then name the licence that a
sequence of identifiers stands for; the first rule that fits wins, so the rules
for longer notices come first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shopstream.llm.texts import read_documents, slices, whole_text

#: How GNU licences go on after their name, with the versions to fill in.
OR_LATER = r"(?:.{{0,80}}either )?(?:version |v)(?P<version>{})(?:\.0)? (?:of the license )?or (?:at your option )?(?:any )?later"
ONLY = r"(?:as published by the free software foundation )?(?:version |v)(?P<version>{})(?:\.0)?(?![.\w])"
#: Known sentences after ``normalised``, as patterns found in a sentence.
SENTENCES = {
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"above copyright notice and this permission notice shall be included in all copies",
    "isc-grant": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted",
    "as-is": r"software is provided as is\b",
    "as-is-holders": r"software is provided by .{1,80} as is\b",
    "no-liability": r"in no event shall .{1,160} be liable for any",
    "bsd-use": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-name": r"neither the names? of .{1,120} may be used to endorse or promote products",
    "apache-2": r"licensed under the apache license,? version 2\.0",
    "apache-only": r"you may not use this file except in compliance with the license",
    "apache-copy": r"you may obtain a copy of the license at",
    "apache-as-is": r"software distributed under the license is distributed on an as is basis",
    "gnu-gpl-later": rf"gnu general public license {OR_LATER.format('[23]')}",
    "gnu-lgpl-later": rf"gnu (?:lesser|library) general public license {OR_LATER.format('2|2[.]1|3')}",
    "gnu-agpl-later": rf"gnu affero general public license {OR_LATER.format('3')}",
    "gnu-gpl": rf"gnu general public license {ONLY.format('[23]')}",
    "gnu-lgpl": rf"gnu (?:lesser|library) general public license {ONLY.format('2|2[.]1|3')}",
    "gnu-agpl": rf"gnu affero general public license {ONLY.format('3')}",
    "mpl-2": r"subject to the terms of the mozilla public license,? v(?:ersion)?\.? ?2\.0",
    "mit-name": r"(?:under|subject to) (?:the )?(?:terms of )?(?:the )?mit license\b",
    "bsd-name-only": r"(?:under|subject to) (?:the )?(?:terms of )?(?:the |a )?(?:bsd )?(?P<version>[23]) clause (?:bsd )?license\b",
    "creative-commons": r"(?:under|subject to) (?:the |a )?(?:cc|creative commons) (?P<version>(?:by|attribution)(?: nc| non ?commercial)?"
    r"(?: sa| share ?alike| nd| no ?deriv(?:ative)?s)?(?: [1-4]\.[05])?)\b",
}
#: Identifiers in their order in the text, and the licence that they stand for.
RULES = (
    (("bsd-use", "bsd-source", "bsd-binary", "bsd-name"), "BSD-3-Clause"),
    (("bsd-use", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("mit-grant", "mit-notice"), "MIT"),
    (("mit-grant",), "MIT"),
    (("isc-grant",), "ISC"),
    (("apache-2", "apache-only"), "Apache-2.0"),
    (("apache-2",), "Apache-2.0"),
    (("gnu-gpl-later",), "GPL-{version}-or-later"),
    (("gnu-lgpl-later",), "LGPL-{version}-or-later"),
    (("gnu-agpl-later",), "AGPL-{version}-or-later"),
    (("gnu-agpl",), "AGPL-{version}"),
    (("gnu-lgpl",), "LGPL-{version}"),
    (("gnu-gpl",), "GPL-{version}"),
    (("mpl-2",), "MPL-2.0"),
    (("mit-name",), "MIT"),
    (("bsd-name-only",), "BSD-{version}-Clause"),
    (("creative-commons",), "CC-{version}"),
    (("identifier",), "{version}"),
)
#: Sentences that follow a notice and belong to it.
CLOSING = {"as-is", "as-is-holders", "no-liability", "apache-only", "apache-copy", "apache-as-is"}
#: Every known sentence has one of these words.
HINT = r"(?i)licen[sc]e|permission|redistribution|warrant|liable|as is|mit |copyright"
#: Marks that do not end a sentence: in "Foundation; either version 2" and "v. 2.0".
INNER_MARK = r";\W{1,20}(?=(?:either\W{1,20})?version\b)|(?<=\b[vV])\.\W{1,20}(?=\d)"
SENTENCE = re.compile(rf"\S(?:[^.!?;:\n]|{INNER_MARK}|[.!?;:](?!\s|$)|\n(?!\s*\n)(?=[^\n]*\w)(?<![.!?;:]\n))*[.!?;:]?")
#: A tag that names the licence by its identifier, or by several joined ones.
TAG = re.compile(r"(?i:SPDX-License-Identifier)[ \t]*:[ \t]*(ID(?:[ \t]+(?:AND|OR|WITH)[ \t]+ID)*)".replace("ID", r"\(*[\w+-]+(?:[.:][\w+-]+)*\)*"))
SHORT_NAMES = {"attribution": "by", r"non ?commercial": "nc", r"share ?alike": "sa", r"no ?deriv(?:ative)?s": "nd"}
KNOWN = {name: re.compile(pattern) for name, pattern in SENTENCES.items()}


def normalised(sentence: str) -> str:
    """Lower case, one spelling of licence, and words set apart by single blanks;
    dots within version numbers stay."""
    text = sentence.lower().replace("licence", "license")
    text = re.sub(r"\.(?!\d)|[^\w.]+", " ", text)
    return " ".join(text.split())


def version_in(name: str, found: re.Match) -> str:
    """The version part of a licence's identifier."""
    version = found.groupdict().get("version", "")
    if name.startswith("gnu") and "." not in version:
        return f"{version}.0"
    for long, short in SHORT_NAMES.items():
        version = re.sub(long, short, version)
    return version.upper().replace(" ", "-")


def known_sentences(text: str) -> list[tuple[str, str, int, int]]:
    """The known sentences and tags of a text: name, version, start and end."""
    known, at = [], 0
    for tag in [*TAG.finditer(text), None]:
        for found in SENTENCE.finditer(text, at, tag.start() if tag else len(text)):
            plain = normalised(found[0])
            for name, pattern in KNOWN.items():
                if match := pattern.search(plain):
                    known.append((name, version_in(name, match), found.start(), found.end()))
                    break
        if tag:
            at = tag.end()
            whole = tag[1].count("(") == tag[1].count(")")
            known.append(("identifier", tag[1] if whole else tag[1].strip("()"), tag.start(), at))
    return known


def notices(text: str) -> list[tuple[str, int, int, int]]:
    """The licence notices of a text: name, start, end and number of sentences."""
    known = known_sentences(text)
    out, i = [], 0
    while i < len(known):
        names = tuple(k[0] for k in known[i:])
        for sequence, licence in RULES:
            if names[: len(sequence)] == sequence:
                last = i + len(sequence)
                while last < len(known) and known[last][0] in CLOSING:
                    last += 1
                out.append((licence.format(version=known[i][1]), known[i][2], known[last - 1][3], last - i))
                i = last
                break
        else:
            i += 1
    return out


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licence notices in every whole ``text``, one row per notice.

    Returns ``doc_id, license, start, end, sentences``: the span in code points,
    the end exclusive, and how many known sentences it has. Texts without a notice,
    null and empty ones give no row; a repeated notice gives one row each time.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.filter(pc.match_substring_regex(batch.column("text"), HINT))
            pairs = zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)
            rows = [(doc_id, *notice) for doc_id, text in pairs for notice in notices(text)]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "license", "start", "end", "sentences"]
            )

    rows = documents.select(documents["doc_id"].cast("long"), whole_text())
    return rows.mapInArrow(scan, "doc_id long, license string, start int, end int, sentences int")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in every document."""
    return scan_licenses(read_documents(spark, tables_dir))
