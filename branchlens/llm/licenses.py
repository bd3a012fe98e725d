"""License detection by ordered signature rules.

A text is reduced to its words, and every rule is a regular expression over
them. Only rules of which a keyword is among the text's words are run. Where detections
overlap, one that lies within another of at least its priority is dropped, so
"gpl 3" wins over the bare "gpl" inside it. Licenses are found by name, by
identifier and by the wording of their texts. The notices in ``NOTICES`` are
always reported.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII signs other than letters and digits separate words.
WORD_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256))

# Notices reported wherever their words stand together: label, words.
NOTICES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

_V = r"(?: version)?(?: v)? ?"  # "version 2", "v2", "2"
_NONE = r"(?! (?:version |v ?)?\d)"  # no version follows, so the usual one is meant
# License names as their words appear in texts: label, keyword that must occur, name, identifier.
FAMILIES: list[tuple[str, str, str, str]] = [
    ("agpl-3.0", "affero", rf"(?:gnu )?affero general public license{_V}3(?: 0)?", r"agpl ?v?3(?: 0)?"),
    ("gpl-1.0", "general", rf"(?:gnu )?general public license{_V}1(?: 0)?", r"gpl ?v?1(?: 0)?"),
    ("gpl-2.0", "general", rf"(?:gnu )?general public license{_V}2(?: 0)?", r"gpl ?v?2(?: 0)?"),
    ("gpl-3.0", "general", rf"(?:gnu )?general public license{_V}3(?: 0)?", r"gpl ?v?3(?: 0)?"),
    ("lgpl-2.1", "lesser", rf"(?:gnu )?lesser general public license{_V}2 1", r"lgpl ?v?2 1"),
    ("lgpl-3.0", "lesser", rf"(?:gnu )?lesser general public license{_V}3(?: 0)?", r"lgpl ?v?3(?: 0)?"),
    ("gfdl-1.3", "documentation", rf"(?:gnu )?free documentation license(?:{_V}1 3|{_NONE})", r"gfdl 1 3"),
    ("apache-1.1", "apache", rf"apache(?: software)? license{_V}1 1", r"apache 1 1"),
    ("apache-2.0", "apache", rf"apache(?: software)? license{_V}2(?: 0)?", r"apache 2(?: 0)?"),
    ("mit", "mit", r"mit license", r"mit"),
    ("mit-0", "attribution", r"mit no attribution(?: license)?", r"mit 0"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd)(?: license)?", r"bsd 2 clause"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd)(?: license)?", r"bsd 3 clause"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd)(?: license)?", r"bsd 4 clause"),
    ("0bsd", "bsd", r"(?:zero clause bsd|bsd zero clause)(?: license)?", r"0bsd"),
    ("isc", "isc", r"isc license", r"isc"),
    ("mpl-1.1", "mozilla", rf"mozilla public license{_V}1 1", r"mpl 1 1"),
    ("mpl-2.0", "mozilla", rf"mozilla public license{_V}2(?: 0)?", r"mpl 2(?: 0)?"),
    ("epl-1.0", "eclipse", rf"eclipse public license{_V}1(?: 0)?", r"epl 1(?: 0)?"),
    ("epl-2.0", "eclipse", rf"eclipse public license{_V}2(?: 0)?", r"epl 2(?: 0)?"),
    ("cddl-1.0", "distribution", rf"common development and distribution license(?:{_V}1(?: 0)?|{_NONE})", r"cddl 1(?: 0)?"),
    ("cpl-1.0", "common", rf"common public license{_V}1(?: 0)?", r"cpl 1(?: 0)?"),
    ("eupl-1.2", "european", rf"european union public licence(?:{_V}1 2|{_NONE})", r"eupl 1 2"),
    ("artistic-2.0", "artistic", rf"artistic license(?:{_V}2(?: 0)?|{_NONE})", r"artistic 2(?: 0)?"),
    ("bsl-1.0", "boost", rf"boost software license(?:{_V}1(?: 0)?|{_NONE})", r"bsl 1(?: 0)?"),
    ("busl-1.1", "business", rf"business source license(?:{_V}1 1|{_NONE})", r"busl 1 1"),
    ("zlib", "zlib", r"zlib license", r"zlib"),
    ("unlicense", "unlicense", r"the unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl(?: license)?", r"wtfpl"),
    ("ofl-1.1", "font", rf"(?:sil )?open font license(?:{_V}1 1|{_NONE})", r"ofl 1 1"),
    ("psf-2.0", "python", rf"python software foundation license(?:{_V}2(?: 0)?|{_NONE})", r"psf 2(?: 0)?"),
    ("postgresql", "postgresql", r"postgresql license", r"postgresql"),
    ("ms-pl", "microsoft", r"microsoft public license", r"ms pl"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license", r"ms rl"),
    ("afl-3.0", "academic", rf"academic free license(?:{_V}3(?: 0)?|{_NONE})", r"afl 3(?: 0)?"),
    ("osl-3.0", "open", rf"open software license(?:{_V}3(?: 0)?|{_NONE})", r"osl 3(?: 0)?"),
    ("odbl-1.0", "database", rf"open database license(?: 1 0|{_NONE})", r"odbl 1(?: 0)?"),
    ("odc-by-1.0", "commons", rf"open data commons attribution license(?: 1 0|{_NONE})", r"odc by 1(?: 0)?"),
    ("pddl-1.0", "dedication", rf"public domain dedication and license(?: 1 0|{_NONE})", r"pddl 1(?: 0)?"),
    ("ncsa", "illinois", r"university of illinois ncsa open source license", r"ncsa"),
    ("upl-1.0", "universal", rf"universal permissive license(?: v?1 0|{_NONE})", r"upl 1(?: 0)?"),
    ("elastic-2.0", "elastic", rf"elastic license(?: v?2(?: 0)?|{_NONE})", r"elastic 2(?: 0)?"),
    ("sspl-1.0", "server", rf"server side public license(?: v?1|{_NONE})", r"sspl 1(?: 0)?"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?", r"cc0 1(?: 0)?"),
]
# Creative Commons terms: identifier, wording.
CC_TERMS = {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nd": "attribution no ?deriv(?:ative)?s",
    "by-nc": "attribution non ?commercial",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s",
}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
# Names without a version: label, keyword that must occur, wording.
UNVERSIONED = [
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e"), ("agpl", "agpl", r"agpl"),
    ("lgpl", "general", r"(?:gnu )?(?:lesser|library) general public licen[cs]e"), ("lgpl", "lgpl", r"lgpl"),
    ("gpl", "general", r"(?:gnu )?general public licen[cs]e"), ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("apache", "apache", r"apache(?: software)? licen[cs]e|(?<=licensed under )apache|(?<=licensed under the )apache"),
    ("bsd", "bsd", r"bsd(?: style)? licen[cs]e|(?<=licensed under )bsd|(?<=licensed under the )bsd"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e"), ("mpl", "mpl", r"under (?:the )?mpl"),
    ("epl", "eclipse", r"eclipse public licen[cs]e"), ("epl", "epl", r"under (?:the )?epl"),
    ("cpl", "common", r"common public licen[cs]e"), ("gfdl", "gfdl", r"gfdl"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[cs]e"), ("artistic", "artistic", r"artistic licen[cs]e"),
    ("ofl", "font", r"open font licen[cs]e"), ("afl", "academic", r"academic free licen[cs]e"),
    ("eupl", "european", r"european union public licen[cs]e"), ("osl", "open", r"open software licen[cs]e"),
    ("cddl", "distribution", r"common development and distribution licen[cs]e"),
]
_UP_TO = r"(?: [^ ]+){0,250}? "  # the words of a text between two of its passages
_BSD = r"redistribution and use in source and binary forms"
_MIT = r"permission is hereby granted free of charge"
_ISC = r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"
_FSF = r"general public license as published by the free software foundation(?: either)? version"
# Wording of license texts and file headers: label, words that must occur, wording. The longest match wins.
TEXTS = [
    ("mit", "hereby granted", rf"{_MIT}(?! to any person or organization)"),
    ("mit-0", "hereby granted", rf"{_MIT}{_UP_TO}furnished to do so the software is provided"),
    ("ncsa", "hereby granted", rf"{_MIT}{_UP_TO}to deal with the software"),
    ("bsl-1.0", "hereby granted", rf"{_MIT} to any person or organization"),
    ("bsd", "binary forms", _BSD),
    ("bsd-2-clause", "binary forms", rf"{_BSD}{_UP_TO}provided with the distribution this software is provided"),
    ("bsd-3-clause", "binary forms", rf"{_BSD}{_UP_TO}(?:neither the names?|the names? of the author may not|may not be used to endorse)"),
    ("bsd-4-clause", "binary forms", rf"{_BSD}{_UP_TO}all advertising materials{_UP_TO}(?:neither the names?|may not be used to endorse)"),
    ("isc", "hereby granted", _ISC),
    ("0bsd", "hereby granted", rf"{_ISC} the software is provided"),
    ("postgresql", "written agreement", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement"),
    ("zlib", "plainly marked", r"altered source versions must be plainly marked as such"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "you just do what", r"you just do what the fuck you want to"),
    ("apache-2.0", "each contributor hereby", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("gpl-1.0", "software companies", r"the license agreements of most software companies try to keep users at the mercy of those companies"),
    ("gpl-2.0", "take away your freedom", r"the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public license"),
    ("gpl-3.0", "copyleft", r"the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("agpl-3.0", "copyleft", r"the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("cc0-1.0", "deed", r"the person who associated a work with this deed has dedicated the work to the public domain"),
    *[(f"gpl-{v}.0", "as published by", rf"(?:gnu )?{_FSF} {v}(?: 0)?") for v in (1, 2, 3)],
    ("lgpl-2.0", "as published by", rf"(?:gnu )?library {_FSF} 2(?: 0)?"),
    ("lgpl-2.1", "as published by", rf"(?:gnu )?lesser {_FSF} 2 1"),
    ("lgpl-3.0", "as published by", rf"(?:gnu )?lesser {_FSF} 3(?: 0)?"),
    ("agpl-3.0", "as published by", rf"(?:gnu )?affero {_FSF} 3(?: 0)?"),
]
TEXT_PRIORITY = 2
# How a text states its license, strongest first: priority, word that must occur, wording around name or identifier.
STATEMENTS = [
    (4, "spdx", "spdx license identifier {identifier}"),
    (3, "under", "under (?:the )?(?:terms of )?(?:the )?(?:{name}|{identifier})"),
    (3, "license", "license {identifier}"),
    (2, "", "{name}"),
    (2, "licensed", "licensed under (?:[^ ]+ ){{1,8}}?(?:and|or) (?:the )?{identifier}"),
]
NOTICE_PRIORITY = 1
TOP_PRIORITY = 4


class Rule(NamedTuple):
    """A signature; it is tried where ``needed`` and one of ``keywords`` occur. A match has a keyword as a whole word."""

    label: str
    priority: int
    needed: bytes
    keywords: tuple[bytes, ...]
    pattern: re.Pattern


class Detection(NamedTuple):
    """A license found from word ``start`` up to but not including word ``end``."""

    label: str
    priority: int
    start: int
    end: int


def _whole_words(pattern: str) -> re.Pattern:
    return re.compile(f"(?<![^ ])(?:{pattern})(?![^ ])".encode())


def first_words(code: str) -> list[str]:
    """The words an identifier can begin with: its version may be joined to its name, as in "gplv3"."""
    name, version = re.match(r"([a-z0-9]+)(?: \?v\?(\d))?", code).groups()
    return [name, f"{name}{version}", f"{name}v{version}"] if version else [name]


def build_rules() -> list[Rule]:
    """Rules per license for each way of stating it, its wording and its bare name, strongest first."""
    families = [(label, (keyword, *first_words(code)), name, code) for label, keyword, name, code in FAMILIES]
    for terms, wording in CC_TERMS.items():
        for version in CC_VERSIONS:
            code, spoken = f"cc {terms.replace('-', ' ')}", version.replace(".", " ")
            name = f"(?:{code}|creative commons {wording}){_V}{spoken}"
            families.append((f"cc-{terms}-{version}", ("cc", "creative"), name, f"{code} {spoken}"))
    rules = []
    for label, keywords, name, code in families:
        for priority, needed, wording in STATEMENTS:
            pattern = wording.format(name=name, identifier=f"(?:{code})")
            rules.append(Rule(label, priority, needed.encode(), tuple(k.encode() for k in keywords), _whole_words(pattern)))
    for label, needed, wording in TEXTS:
        keyword = max(needed.split(), key=len)
        rules.append(Rule(label, TEXT_PRIORITY, needed.encode(), (keyword.encode(),), _whole_words(wording)))
    for label, keyword, wording in UNVERSIONED:
        rules.append(Rule(label, NOTICE_PRIORITY, b"", (keyword.encode(),), _whole_words(wording)))
    for terms, wording in CC_TERMS.items():
        pattern = _whole_words(f"cc {terms.replace('-', ' ')}|creative commons {wording}")
        rules.append(Rule(f"cc-{terms}", NOTICE_PRIORITY, b"", (b"cc", b"creative"), pattern))
    return sorted(rules, key=lambda rule: -rule.priority)


def words_of(text: str) -> bytes:
    """The lower-case words of a text with single spaces between them."""
    return b" ".join(text.encode("utf-8", "replace").lower().translate(WORD_BYTES).split())


def word_places(words: bytes) -> Callable[[int], int]:
    """Number of words before a place in a text of words."""
    spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == ord(" "))
    return lambda at: int(np.searchsorted(spaces, at))


def rules_by_keyword(rules: Iterable[Rule]) -> dict[bytes, list[Rule]]:
    """The rules to try for each keyword."""
    found: dict[bytes, list[Rule]] = defaultdict(list)
    for rule in rules:
        for keyword in rule.keywords:
            found[keyword].append(rule)
    return found


def rules_for(words: bytes, by_keyword: dict[bytes, list[Rule]]) -> set[Rule]:
    """Rules that can apply to a text. One pass over its words finds them, however many rules there are."""
    return {rule for keyword in by_keyword.keys() & words.split() for rule in by_keyword[keyword]}


def detect(words: bytes, rules: Iterable[Rule]) -> list[Detection]:
    """Licenses stated in a text, strongest first; contained detections of no higher priority are dropped."""
    found: list[Detection] = []
    occurs: dict[bytes, bool] = {}
    place = None
    for rule in rules:
        for key in (rule.needed, *rule.keywords):
            if key not in occurs:
                occurs[key] = key in words
        if occurs[rule.needed] and any(occurs[key] for key in rule.keywords):
            for match in rule.pattern.finditer(words):
                place = place or word_places(words)
                found.append(Detection(rule.label, rule.priority, place(match.start()), place(match.end()) + 1))
    return sorted(outermost(found), key=lambda d: (-d.priority, d.start - d.end, d.start, d.label))


def outermost(found: list[Detection]) -> Iterator[Detection]:
    """Detections that no other of the same or a higher priority contains; of equal ones the first by label.

    For each priority one pass in the order of starts, which remembers how far the detections reach.
    """
    for priority in {d.priority for d in found}:
        reach = -1
        rivals = [d for d in found if d.priority >= priority]
        for one in sorted(rivals, key=lambda d: (d.start, d.priority == priority, -d.end, d.label)):
            if one.priority == priority and one.end > reach:
                yield one
            reach = max(reach, one.end)


def notices(words: bytes, patterns: dict[str, re.Pattern]) -> list[Detection]:
    """All places of the fixed notices."""
    stated = {label: pattern for label, pattern in patterns.items() if NOTICES[label].encode() in words}
    matches = [(label, match) for label, pattern in stated.items() for match in pattern.finditer(words)]
    place = word_places(words) if matches else None
    return [Detection(label, NOTICE_PRIORITY, place(m.start()), place(m.end()) + 1) for label, m in matches]


SCAN_FIELDS = "n_words long, notices array<struct<label string, start long>>, licenses array<struct<label string, start long>>, score double"


def license_scan(text: Column) -> Column:
    """Struct of ``n_words``, ``notices`` and ``licenses`` (label, first word) and ``score``.

    The score is that of the strongest statement: 1 for a machine-readable
    identifier down to 0.25 for a bare notice, 0 where there is none. Null and
    empty texts have no words.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        by_keyword = rules_by_keyword(build_rules())
        fixed = {label: _whole_words(phrase) for label, phrase in NOTICES.items()}
        found = lambda detections: [{"label": d.label, "start": d.start} for d in detections]
        for texts in batches:
            rows = []
            for value in texts:
                words = words_of(value.as_py() or "")
                base, more = notices(words, fixed), detect(words, rules_for(words, by_keyword))
                score = max((d.priority for d in (*base, *more)), default=0) / TOP_PRIORITY
                n_words = words.count(b" ") + 1 if words else 0
                rows.append({"n_words": n_words, "notices": found(base), "licenses": found(more), "score": score})
            place = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))
            kind = [("n_words", pa.int64()), ("notices", place), ("licenses", place), ("score", pa.float64())]
            yield pa.array(rows, pa.struct(kind))

    return F.arrow_udf(run, SCAN_FIELDS).asNondeterministic()(text)
