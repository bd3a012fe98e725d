"""License rules, their precedence, and fixed notices against a plain search."""

from __future__ import annotations

import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from branchlens.llm import licenses
from tests.conftest import data_dir

STATED = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3.0"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "Creative Commons Attribution-ShareAlike 3.0": ["cc-by-sa-3.0"],
    "SPDX-License-Identifier: MIT": ["mit"],
    "Released under the MIT License, or the BSD 3-Clause License": ["bsd-3-clause", "mit"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": ["mit"],
    "Redistribution and use in source and binary forms, with or without modification": ["bsd"],
    "Redistribution and use in source and binary forms are permitted. Neither the name of the owner": ["bsd-3-clause"],
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": ["isc"],
    "the GNU General Public License as published by the Free Software Foundation, either version 2 of the License": ["gpl-2.0"],
    "See the Apache License": ["apache"],
    "You get it under the GPL": ["gpl"],
    "LGPL": ["lgpl"],
    "Shared as CC BY-SA": ["cc-by-sa"],
    "Permission to commit under my apache helicopter": [],
    "": [],
}


@pytest.mark.parametrize("text", STATED)
def test_statements(text):
    found = licenses.detect(licenses.words_of(text), licenses.build_rules())
    assert sorted({d.label for d in found}) == STATED[text]


def test_there_are_hundreds_of_rules_in_order():
    rules = licenses.build_rules()
    assert len(rules) > 250 and [r.priority for r in rules] == sorted((r.priority for r in rules), reverse=True)


def test_notices_equal_a_plain_search(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet")).select("doc_id", "text")
    extra = [None, "", "CC BY cc-by, cc by CCBY", "All Rights  Reserved. all rights\nreserved", "é general public license", "a" * 90000]
    docs = docs.unionByName(spark.createDataFrame([(-i - 1, t) for i, t in enumerate(extra)], "doc_id long, text string"))
    got = {r.doc_id: r.s for r in docs.select("doc_id", licenses.license_scan(F.col("text")).alias("s")).collect()}
    stated = 0
    for r in docs.collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        want = sorted(
            (label, i) for label, phrase in licenses.NOTICES.items() for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        )
        assert got[r.doc_id].n_words == len(words)
        assert sorted((n.label, n.start) for n in got[r.doc_id].notices) == want
        assert (got[r.doc_id].score > 0) == bool(want or got[r.doc_id].licenses)
        stated += bool(want)
    assert stated > 5


def labels_in(text):
    return {d.label for d in licenses.detect(licenses.words_of(text), licenses.build_rules())}


@pytest.mark.parametrize("text, wanted", [
    ("GNU Free Documentation License, Version 1.2", {"gfdl"}), ("GNU Free Documentation License, Version 1.3", {"gfdl-1.3"}),
    ("GNU Free Documentation License", {"gfdl-1.3"}), ("Artistic License 1.0", {"artistic"}), ("Artistic License 2.0", {"artistic-2.0"}),
    ("SIL Open Font License v1.0", {"ofl"}), ("Academic Free License 2.1", {"afl"}), ("European Union Public Licence v1.1", {"eupl"}),
    ("Licensed under MIT and Apache 2.0", {"mit", "apache-2.0"}), ("licensed under the MIT license or the GPL 3", {"mit", "gpl-3.0"}),
])
def test_versions_and_several_licenses(text, wanted):
    assert labels_in(text) == wanted


def test_contained_detections_against_all_pairs():
    pick = random.Random(2)
    found = [licenses.Detection(pick.choice("abc"), pick.randrange(3), a := pick.randrange(40), a + pick.randrange(1, 12)) for _ in range(300)]
    order = sorted(found, key=lambda d: (-d.priority, d.start - d.end, d.start, d.label))
    wanted = [d for i, d in enumerate(order) if not any(k.start <= d.start and d.end <= k.end for k in order[:i])]
    assert sorted(licenses.outermost(found)) == sorted(wanted)


def test_a_long_text_full_of_license_names():
    text = "Licensed under the MIT license. See the Apache License 2.0 and the GPL. " * 70_000
    start = time.process_time()
    assert {"mit", "apache-2.0"} <= labels_in(text)
    assert time.process_time() - start < 60


@pytest.mark.parametrize("text", [
    *STATED, "Under GPLv3, GPL2 or gpl v1", "License: LGPLv2.1 / lgpl3", "under AGPLv3.0", "license agpl3", "SPDX-License-Identifier: GPLv2",
    "Each contributor hereby grants to you a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license",
    "Altered source versions must be plainly marked as such", "Creative Commons Attribution-NonCommercial", "licensed under the BSD",
])
def test_rules_found_by_keyword_detect_as_much_as_all_rules(text):
    rules, words = licenses.build_rules(), licenses.words_of(text)
    everywhere = [rule._replace(needed=b"", keywords=(b"",)) for rule in rules]
    assert licenses.detect(words, licenses.rules_for(words, licenses.rules_by_keyword(rules))) == licenses.detect(words, everywhere)


def test_words_that_only_contain_a_keyword_call_for_no_rule():
    words = licenses.words_of("We permit a simple example: reopened, generally, discreet.")
    assert not licenses.rules_for(words, licenses.rules_by_keyword(licenses.build_rules()))
