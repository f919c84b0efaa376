"""Licence scan: known licence sentences first, then ordered rules over their sequence.

A text is cut into sentences, which are normalised and mapped to identifiers of known licence
sentences. Some are fixed phrases of licence texts. Others name a licence: a tag, a title, or words such
as "released under" with the licence and its version after them, whatever stands around them. Ordered
rules, the most specific first, then match runs of identifiers: several sentences of one licence
count as one finding, and a sentence that several licences share only counts where its neighbours
tell which one it is. Merely speaking of a licence is no finding.

Licences are reported by their SPDX names where a version is given, else by the family alone
(``GPL``). A sentence ends at a full stop, colon, semicolon, question or exclamation mark before white
space, or at a line end unless the next line goes on in lower case, as wrapped notices do. Null,
empty and blank texts have no findings, and an empty table gives none; very long texts are read whole.
Repeated rows and repeated or null ids each keep their row, and other columns are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from featurelens.llm.texts import map_texts

#: Phrases of licence texts, normalised: lower case, only letters, digits and dots within numbers.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "notice-kept": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": "software is provided as is",
    "as-is-holders": "software is provided by the copyright holders and contributors as is",
    "apache-use": "you may not use this file except in compliance with the license",
    "bsd-permit": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-names": "neither the name of",
    "all-rights": "all rights reserved",
}

GNU = ("AGPL", "LGPL", "GPL")
#: How normalised sentences name each licence family; the first that fits at a place counts.
NAMES = {
    "AGPL": r"(?:gnu )?affero general public licen[sc]e|(?:gnu )?agpl",
    "LGPL": r"(?:gnu )?(?:lesser|library) general public licen[sc]e|(?:gnu )?lgpl",
    "GPL": r"(?:gnu )?general public licen[sc]e|(?:gnu )?gpl",
    "Apache": r"apache",
    "MPL": r"mozilla public|mpl",
    "EPL": r"eclipse public|epl",
    "EUPL": r"european union public|eupl",
    "CC0": r"cc0|creative commons zero",
    "CC": r"(?:creative commons|cc)(?: (?:by|attribution|nc|non ?commercial|sa|share ?alike|nd|no ?deriv\w*))+",
    "BSD": r"(?:(?:[234]|two|three|four) clause |simplified |new |modified |revised |original )?bsd(?: [234] clause)?",
    "MIT": r"mit|expat",
    "ISC": r"isc",
    "Zlib": r"zlib",
    "BSL": r"boost software",
    "Artistic": r"artistic",
    "OFL": r"sil open font",
    "Unlicense": r"unlicen[sc]e",
}
#: Families whose licences are told apart by version.
VERSIONED = {*GNU, "Apache", "MPL", "EPL", "EUPL", "CC0", "CC", "BSL", "Artistic", "OFL"}
_CLAUSES = {"2": "2", "two": "2", "simplified": "2", "3": "3", "three": "3", "new": "3", "modified": "3", "revised": "3",
            "4": "4", "four": "4", "original": "4"}
_TERMS = (("NC", r"\bnc\b|non ?commercial"), ("SA", r"\bsa\b|share ?alike"), ("ND", r"\bnd\b|no ?deriv"))

#: Ordered rules: the first that fits at a place wins and uses up its sentences. Those with ``?`` may be missing.
RULES = [
    ("MIT", ["name:MIT?", "all-rights?", "mit-grant", "notice-kept?", "as-is?"]),
    ("BSL-1.0", ["name:BSL-1.0?", "boost-grant", "as-is?"]),
    ("ISC", ["name:ISC?", "all-rights?", "isc-grant", "as-is?"]),
    ("Zlib", ["name:Zlib?", "as-is?", "zlib-grant"]),
    ("Unlicense", ["name:Unlicense?", "unlicense-grant", "as-is?"]),
    ("BSD-3-Clause", ["name:BSD-3-Clause?", "all-rights?", "bsd-permit", "bsd-source", "bsd-binary", "bsd-names", "as-is-holders?"]),
    ("BSD-2-Clause", ["name:BSD-2-Clause?", "all-rights?", "bsd-permit", "bsd-source", "bsd-binary", "as-is-holders?"]),
    ("Apache-2.0", ["name:Apache-2.0", "apache-use"]),
    *((f"{name}-{version}-{later}", [f"name:{name}", f"version:{version}-{later}"])
      for name in GNU for version in ("1.0", "2.0", "2.1", "3.0") for later in ("only", "or-later")),
    ("all-rights-reserved", ["all-rights"]),
]

#: Every text with a finding holds one of these once all but letters and digits are spaces; others are not cut up.
TRIGGERS = (b"licens", b"licenc", b"permission", b"redistribut", b" the name of ", b" rights reserved", b" is provided ", b"public domain",
            b"creative commons", b" apache", b"gpl", b" mpl", b" epl", b" eupl", b" cc0", b" cc by", b" bsd", b" mit ", b" expat ", b" isc ", b" zlib")
_PLAIN = bytes(c if chr(c).isalnum() and c < 128 else 32 for c in range(256)).lower()
_END = re.compile(r"(?<=[.:;?!])(?<!dentifier:)(?<!icense:)(?<!icence:)\s+|\n(?![ \t*#/(]*[a-z])")
_NOISE = re.compile(r"[^a-z0-9.+]+|\.(?![0-9])|(?<![0-9])\+")
_PHRASES = re.compile("|".join(rf"(?P<p{i}>\b{phrase}\b)" for i, phrase in enumerate(SENTENCES.values())))
_NAMES = re.compile("|".join(rf"(?P<{name}>\b(?:{form})(?=v?[0-9]|\b))" for name, form in NAMES.items()))
_GRANTS = re.compile(r"\b(?:licen[sc]ed|released|distributed?|redistributed?|available|published|offered|provided|covered|used?|copy|copied|modify|modified)"
                     r"(?: \S+){0,8}? (?:under|by)\b|^licen[sc]e\b")
_LATER = r"(?P<later>\+| or (?:at your option )?(?:any )?(?:later|newer))"
_VERSION_AFTER = re.compile(r"(?: (?:public|international|unported|generic|licen[sc]e|software|font|version|[al]?gpl|mpl|epl|eupl|universal"
                            r"|as published by the free software foundation|either))* ?v? ?(?P<version>[0-9](?:\.[0-9])?)(?![0-9.])(?: of the licen[sc]e)?" + _LATER + "?")
_VERSION_BEFORE = re.compile(r"\bv(?:ersion )?(?P<version>[0-9](?:\.[0-9])?)" + _LATER + r"?(?: version)? of the $")
_VERSION_ALONE = re.compile(r"(?:either )?version (?P<version>[0-9](?:\.[0-9])?)(?: of the licen[sc]e)?" + _LATER + "?")
_TITLE_WORDS = re.compile(r"(?:the|licen[sc]e|public|software|version|text|mit|[al]?gpl|january|june|november|[0-9.]+|v[0-9.]+| )*")
_TAG = re.compile(r"spdx-licen[sc]e-identifier:\s*(\(*[\w.+-]+\)*(?:\s+(?:and|or|with)\s+\(*[\w.+-]+\)*)*)", re.IGNORECASE)


def may_concern_licences(text: bytes) -> bool:
    words = b" " + b" ".join(text.translate(_PLAIN).split()) + b" "
    return any(t in words for t in TRIGGERS)


def normalise(sentence: str) -> str:
    return " ".join(_NOISE.sub(" ", sentence.lower()).split())


def _versioned(name: str, found: re.Match | None) -> str:
    if not found:
        return name
    version = found["version"] if "." in found["version"] else found["version"] + ".0"
    return f"{name}-{version}" + (("-or-later" if found["later"] else "-only") if name in GNU else "")


def _named(sentence: str, start: int = 0) -> Iterator[tuple[str, int, int]]:
    """Licences named from ``start`` on, and where each name with its version begins and ends."""
    for m in _NAMES.finditer(sentence, start):
        name, words = m.lastgroup, m[0]
        if name == "BSD":
            clauses = next((_CLAUSES[w] for w in words.split() if w in _CLAUSES), None)
            yield f"BSD-{clauses}-Clause" if clauses else "BSD", m.start(), m.end()
            continue
        if name == "CC":
            name = "-".join(["CC-BY", *(term for term, form in _TERMS if re.search(form, words))])
        after = _VERSION_AFTER.match(sentence, m.end()) if m.lastgroup in VERSIONED else None
        before = _VERSION_BEFORE.search(sentence, 0, m.start()) if m.lastgroup in VERSIONED and not after else None
        yield _versioned(name, after or before), m.start(), after.end() if after else m.end()


def _tagged(expression: str) -> list[str]:
    """Licences of a tag such as ``MIT OR GPL-2.0+``; exceptions after ``WITH`` are not licences."""
    words = expression.replace("(", " ").replace(")", " ").split()
    found = [w for before, w in zip(["", *words], words) if w.lower() not in ("and", "or", "with") and before.lower() != "with"]
    gnu = [re.fullmatch(r"([AL]?GPL-[0-9.]+[0-9])(\+?)", w, re.IGNORECASE) for w in found]
    return [f"{m[1].upper()}-{'or-later' if m[2] else 'only'}" if m else w for w, m in zip(found, gnu)]


def identify(sentence: str) -> list[str]:
    """Identifiers of what one sentence says about licences, in its order; mostly none or one."""
    if not may_concern_licences(sentence.encode()) and "version" not in sentence.lower():
        return []
    tag = _TAG.search(sentence)
    if tag:
        return [f"name:{name}" for name in _tagged(tag[1])]
    words = normalise(sentence)
    phrases = [list(SENTENCES)[int(m.lastgroup[1:])] for m in _PHRASES.finditer(words)]
    grant = _GRANTS.search(words)
    names = list(_named(words, grant.end())) if grant else []
    if not names and "licen" in words and len(words) < 100:
        names = [n for n in _named(words) if _TITLE_WORDS.fullmatch(words[:n[1]] + words[n[2]:])][:1]
    alone = _VERSION_ALONE.match(words) if not names else None
    version = [_versioned("GPL", alone).replace("GPL-", "version:")] if alone else []
    return [*(f"name:{n}" for n, _, _ in names), *version, *phrases]


def sentence_ids(text: str) -> list[str]:
    """Identifiers of the known licence sentences, in the order of the text.

    A version on its own only counts right after a licence named without one.
    """
    found: list[str] = []
    for name in (name for sentence in _END.split(text) for name in identify(sentence)):
        if not name.startswith("version:") or (found and found[-1] in [f"name:{g}" for g in GNU]):
            found.append(name)
    return found


def _fits(rule: list[str], ids: list[str], at: int) -> int:
    """How many identifiers from ``at`` on the rule uses up, or 0."""
    end = at
    for part in rule:
        if end < len(ids) and ids[end] == part.rstrip("?"):
            end += 1
        elif not part.endswith("?"):
            return 0
    return end - at


def match_rules(ids: list[str]) -> list[str]:
    """Licences found in a sequence of identifiers; ``unknown`` for a sentence that no rule explains."""
    found, at = [], 0
    while at < len(ids):
        alone = ids[at].removeprefix("name:") if ids[at].startswith("name:") else "unknown"
        name, used = next(((name, n) for name, rule in RULES if (n := _fits(rule, ids, at))), (alone, 1))
        found.append(name)
        at += used
    return found


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, sentences, licences) of every document: known sentences in order, and what they amount to."""

    def look(texts: list[bytes]) -> dict:
        ids = [sentence_ids(t.decode()) if may_concern_licences(t) else [] for t in texts]
        found = [list(dict.fromkeys(match_rules(x))) for x in ids]
        names = pa.list_(pa.string())  # also where no text has any
        return {"sentences": pa.array(ids, names), "licences": pa.array(found, names)}

    return map_texts(docs, look, "sentences array<string>, licences array<string>")
