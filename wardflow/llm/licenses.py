"""Recognise licences by their sentences.

A text is cut into sentences, each is normalised, and known licence sentences
become identifiers such as ``APACHE:2.0``. The sequence of identifiers is then
matched against rules in order, the most specific first; identifiers that a
rule has used are gone for the later ones. Identifiers that no rule takes are
reported as ``unknown``. The title of a licence's full text takes the licences
with it that this text speaks of, so the text names no licence but itself.
Sentences that deny a licence do not count, and comment marks in front of lines
are no part of a sentence.

Defined results: null and empty texts, and texts without a licence sentence,
have no licence. Every text is read whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import read_table

#: Only sentences with one of these can be licence sentences.
HINT = re.compile(r"licen[cs]e|copyright|warrant|permission|permitted|redistribut|public\s+domain|spdx|"
                  r"rights\s+reserved|endorse|\bcc[\s-]?0\b|\bcc[\s-]+by\b", re.I)

_NUMBER = r"(\d(?:\.\d+)*)(?!\d)"


def _versioned(name: str, gap: str) -> str:
    """``name`` with its version: in front, right behind, or after ``gap`` and the word "version"."""
    return (rf"(?:\bversion {_NUMBER} of the )?{name}"
            rf"(?:[ -](?:v\.? ?|{gap}\bversion )?{_NUMBER})?")


#: What may lie between the name and the version, but no other licence's name.
_NEAR = r"(?:(?!gnu |apache |mozilla ).){0,10}?"
_GNU = r"(?:as published by the free software foundation )?(?:(?!gnu |apache |mozilla ).){0,30}?"

_DATE = r" (?:\d+ )?[a-z]+ (?:19|20)\d\d"

#: Identifier and the normalised sentence it stands for; a group becomes part of the identifier.
SENTENCES = [(name, re.compile(pattern)) for name, pattern in [
    ("AGPL-TEXT", rf"^gnu affero general public license version {_NUMBER}{_DATE}"),
    ("LGPL-TEXT", rf"^gnu (?:lesser|library) general public license version {_NUMBER}{_DATE}"),
    ("GPL-TEXT", rf"^gnu general public license version {_NUMBER}{_DATE}"),
    ("GFDL-TEXT", rf"^gnu free documentation license version {_NUMBER}{_DATE}"),
    ("APACHE-TEXT", rf"^apache license version {_NUMBER}{_DATE}"),
    ("MPL-TEXT", rf"^mozilla public license version {_NUMBER}$"),
    ("SPDX", r"spdx license identifier:? ([a-z0-9.+-]+)"),
    ("MIT-GRANT", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("ISC-GRANT", r"permission to use copy modify and/?( or)? distribute this software for any purpose"),
    ("NOTICE", r"the above copyright notice and this permission notice"),
    ("AS-IS", r"(?:software|work) is provided (?:by .{0,80})?as is"),
    ("BSD-GRANT", r"redistribution and use in source and binary forms"),
    ("BSD-SOURCE", r"redistributions of source code must retain"),
    ("BSD-BINARY", r"redistributions in binary form must reproduce"),
    ("BSD-ENDORSE", r"may be used to endorse or promote products"),
    ("OR-LATER", r"or at your option any later version"),
    ("AGPL", _versioned("gnu affero general public license", _GNU)),
    ("LGPL", _versioned("gnu (?:lesser|library) general public license", _GNU)),
    ("GPL", _versioned("gnu general public license", _GNU)),
    ("APACHE", _versioned("apache license", _NEAR)),
    ("MPL", _versioned("mozilla public license", _NEAR)),
    ("GFDL", _versioned("gnu free documentation license", _GNU)),
    ("EPL", rf"\beclipse public license(?:(?: -)? (?:v\.? ?|version )?{_NUMBER})?"),
    ("EUPL", rf"\b(?:european union public licen[cs]e|eupl)(?:[ -]+(?:v\.? ?|version )?{_NUMBER})?"),
    ("BSL", r"\bboost software license"),
    ("ZLIB", r"\bzlib licen[cs]e|altered source versions must be plainly marked"),
    ("ARTISTIC", rf"\bartistic license(?: (?:v\.? ?|version )?{_NUMBER})?"),
    ("CC-NAME", r"\bcreative commons (attribution(?:[ -](?:noncommercial|non-commercial|noderivatives|noderivs|"
                r"no derivatives|sharealike|share alike))*(?: \d[\d.]*)?)"),
    ("CC0", r"\bcc[ -]?0\b"),
    ("CC", r"\bcc[ -](by(?:-(?:nc|nd|sa))*\b(?:[ -]\d[\d.]*)?)"),
    ("MIT", r"\bmit license"),
    ("BSD", r"\bbsd (?:\d-clause )?license"),
    ("ISC", r"\bisc license"),
    ("UNLICENSE", r"released into the public domain"),
    ("RESERVED", r"all rights reserved"),
]]

#: Sequences of identifiers and the licence they make; earlier rules win.
RULES = [
    (("BSD-GRANT", "BSD-SOURCE", "BSD-BINARY", "BSD-ENDORSE"), "BSD-3-Clause"),
    (("BSD-GRANT", "BSD-SOURCE", "BSD-BINARY"), "BSD-2-Clause"),
    (("MIT-GRANT", "NOTICE", "AS-IS"), "MIT"),
    (("MIT-GRANT", "NOTICE"), "MIT"),
    (("MIT-GRANT",), "MIT"),
    (("ISC-GRANT", "AS-IS"), "ISC"),
    (("ISC-GRANT",), "ISC"),
    *[((f"{name}-TEXT",), licence) for name, licence in (
        ("AGPL", "AGPL-{}"), ("LGPL", "LGPL-{}"), ("GPL", "GPL-{}"), ("GFDL", "GFDL-{}"), ("APACHE", "Apache-{}"),
        ("MPL", "MPL-{}"))],
    (("AGPL", "OR-LATER"), "AGPL-{}-or-later"),
    (("LGPL", "OR-LATER"), "LGPL-{}-or-later"),
    (("GPL", "OR-LATER"), "GPL-{}-or-later"),
    (("SPDX",), "{}"),
    (("AGPL",), "AGPL-{}-only"),
    (("LGPL",), "LGPL-{}-only"),
    (("GPL",), "GPL-{}-only"),
    (("APACHE",), "Apache-{}"),
    (("MPL",), "MPL-{}"),
    (("GFDL", "OR-LATER"), "GFDL-{}-or-later"),
    (("GFDL",), "GFDL-{}"),
    (("EPL",), "EPL-{}"),
    (("EUPL",), "EUPL-{}"),
    (("BSL",), "BSL-1.0"),
    (("ZLIB",), "Zlib"),
    (("ARTISTIC",), "Artistic-{}"),
    (("CC-NAME",), "CC-{}"),
    (("CC0",), "CC0-1.0"),
    (("CC",), "CC-{}"),
    (("MIT",), "MIT"),
    (("BSD",), "BSD"),
    (("ISC",), "ISC"),
    (("UNLICENSE",), "Unlicense"),
    (("RESERVED",), "all-rights-reserved"),
]

_GNU_FAMILY = {"GPL", "LGPL", "AGPL", "GFDL", "OR-LATER", "CC", "CC-NAME", "AS-IS", "NOTICE", "RESERVED"}
#: Sentences that the full text of a licence has itself.
WITHIN = {"AGPL-TEXT": _GNU_FAMILY, "LGPL-TEXT": _GNU_FAMILY, "GPL-TEXT": _GNU_FAMILY, "GFDL-TEXT": _GNU_FAMILY,
          "APACHE-TEXT": {"APACHE", "AS-IS"}, "MPL-TEXT": _GNU_FAMILY | {"MPL"}}
#: Sentences that say nothing beside a licence.
COMMON = {"AS-IS", "NOTICE", "RESERVED", "OR-LATER"}
#: Short forms of the words in Creative Commons names.
CC_WORDS = [("attribution", "by"), ("non-?commercial", "nc"), ("share ?alike", "sa"), ("no ?deriv(?:ative)?s", "nd")]

_DENIED = re.compile(r"\bnot (?:be |been |currently )?(?:licen[cs]ed|released|distributed|available|covered) under\b")
_COMMENT = re.compile(r"^[ \t]*(?:/[/*]+|\*+/?|#+(?!cc0)|--+|;+|%+)[ \t]?", re.I | re.M)
_SENTENCE_END = re.compile(r"(?<=[.!?;])\s+(?=\W*[A-Z(])|\n\s*\n")
# #cc0 is a colour
_DECORATION = re.compile(r"#cc0\b|[^\w\s./:+-]+", re.I)


def sentence_identifiers(text: str | None) -> list[tuple[str, str]]:
    """Identifier and detail (such as the version) of each licence sentence, in order."""
    if not text or not HINT.search(_DECORATION.sub("", text)):
        return []
    plain = _DECORATION.sub("", _COMMENT.sub("", text))
    found = []
    for sentence in _SENTENCE_END.split(plain):
        if not HINT.search(sentence):
            continue
        sentence = " ".join(sentence.lower().split())
        if _DENIED.search(sentence):
            continue
        used: list[tuple[int, int]] = []
        here = []
        for name, pattern in SENTENCES:
            for match in pattern.finditer(sentence):
                if all(match.end() <= a or match.start() >= b for a, b in used):
                    used.append(match.span())
                    detail = next(filter(None, match.groups()), "")
                    here.append((match.start(), name, detail.strip().rstrip(".")))
        found += [(name, detail) for _, name, detail in sorted(here)]
    return found


def licences(identifiers: list[tuple[str, str]]) -> list[str]:
    """Licences named by a sequence of sentence identifiers, without repeats, in order.

    A name without a version adds nothing if the text gives its version elsewhere.
    """
    names: list[str | None] = [name for name, _ in identifiers]
    within: set[str] = set()
    for at, name in enumerate(names):
        if name in within:
            names[at] = None
        else:
            within = WITHIN.get(name, set())
    versioned = {name for name, detail in identifiers if detail}
    found = {}
    for sequence, licence in RULES:
        for at in range(len(names) - len(sequence) + 1):
            if tuple(names[at:at + len(sequence)]) == sequence:
                detail = next((d for _, d in identifiers[at:at + len(sequence)] if d), "")
                names[at:at + len(sequence)] = [None] * len(sequence)
                if not detail and len(sequence) == 1 and sequence[0] in versioned:
                    continue
                if sequence == ("CC-NAME",):
                    for word, short in CC_WORDS:
                        detail = re.sub(word, short, detail)
                if licence != "{}":
                    detail = detail.upper().replace(" ", "-")
                    if detail.isdigit():
                        detail += ".0"
                found[at] = licence.format(detail).replace("--", "-").rstrip("-")
    if set(found.values()) - {"all-rights-reserved"}:
        found = {at: licence for at, licence in found.items() if licence != "all-rights-reserved"}
        names = [None if name in COMMON else name for name in names]
    found |= {at: "unknown" for at, name in enumerate(names) if name}
    return list(dict.fromkeys(found[at] for at in sorted(found)))


def licence_scan(docs: DataFrame) -> DataFrame:
    """``doc_id, licences, sentences`` for every row of ``docs`` (``doc_id, text``)."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = [sentence_identifiers(t) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "licences": [licences(k) for k in known],
                "sentences": [[f"{name}:{detail}" if detail else name for name, detail in k] for k in known]})

    return docs.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, licences array<string>, sentences array<string>")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names, with the sentences that show it."""
    return licence_scan(read_table(spark, folder, "documents"))
