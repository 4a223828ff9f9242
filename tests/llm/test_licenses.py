"""Licence detection tests. Notices use standard wording with fictional works and copyright holders."""

import random

import regex

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_udf_or_shuffle,
    make_documents_df,
    records,
    load_sample_table,
    with_conflicting_columns,
)
from wickline.llm.license_rules import (
    ALL_RIGHTS_RESERVED,
    FURTHER_LICENSE,
    RULES,
    SENTENCES,
)
from wickline.llm.licenses import with_licenses
from wickline.llm.queries import detect_document_licenses

BSD = """/* Copyright (c) 2020 Nobody. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must
 *    reproduce the above copyright notice.
"""
ENDORSEMENT = """ * 3. Neither the name of Nobody nor the names of its contributors may be used to
 *    endorse or promote products derived from this software without prior written permission.
"""
MIT_GRANT = "# Permission is hereby granted, free of charge, to\n# any person.\n#\n"
MIT_NOTICE = (
    "# The above notice and this permission notice shall be included in all copies.\n"
)
AS_IS = '# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""
TITLE = "  GNU {} LICENSE\n    Version {}\n\n Copyright (C) Nobody"

CASES = [
    (BSD, ["BSD-2-Clause"], "permissive"),
    (BSD + ENDORSEMENT, ["BSD-3-Clause"], "permissive"),
    (ENDORSEMENT + BSD, ["BSD-2-Clause"], "permissive"),
    (MIT_GRANT + MIT_NOTICE + AS_IS, ["MIT"], "permissive"),
    (MIT_GRANT + AS_IS, ["MIT-0"], "permissive"),
    (MIT_GRANT + "But only on Mondays. " + MIT_NOTICE, [], "none"),
    (GNU.format("", 3), ["GPL-3.0-or-later"], "copyleft"),
    (GNU.format("Lesser ", 2.1), ["LGPL-2.1-or-later"], "weak_copyleft"),
    ("Released under GPLv2.", ["GPL-2.0-only"], "copyleft"),
    (
        "// SPDX-License-Identifier: AGPL-3.0-or-later\nint x;",
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    (
        "Subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    ("a | b | c\nLICENSED UNDER THE MIT LICENCE", ["MIT"], "permissive"),
    ("Available under CC0.", ["CC0-1.0"], "public_domain"),
    (
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License.",
        ["CC-BY-NC-SA-3.0"],
        "restricted",
    ),
    (
        "Text is licensed under CC BY-SA 4.0. License: MIT. License: MIT.",
        ["CC-BY-SA-4.0", "MIT"],
        "copyleft",
    ),
    ("© 2020 Nobody, all rights reserved", [ALL_RIGHTS_RESERVED], "reserved"),
    ("This is not licensed under the MIT License.", [], "unrecognised"),
    ("Licensed under the Homemade Terms.", [], "unrecognised"),
    ("She studied software at MIT and reserved a table for 2.0 hours.", [], "none"),
    (
        EDGE_CASE_TEXTS[-1] + "Licensed under the Apache License 2.0",
        ["Apache-2.0"],
        "permissive",
    ),
    ("SPDX-License-Identifier: GPL-2.0+", ["GPL-2.0-or-later"], "copyleft"),
    ("Available under CC BY-NC.", ["LicenseRef-CC-BY-NC"], "restricted"),
    ("Photo: Jane, CC BY-NC 4.0", ["CC-BY-NC-4.0"], "restricted"),
    ("(cc-by-nc-sa)", ["LicenseRef-CC-BY-NC-SA"], "restricted"),
    ("Released under the GPL.", ["GPL-1.0-or-later"], "copyleft"),
    (
        "MOZILLA PUBLIC LICENSE\n  Version 1.1\n\nAll Rights Reserved.",
        ["MPL-1.1"],
        "weak_copyleft",
    ),
    (
        TITLE.format("LESSER GENERAL PUBLIC", "3, 29 June 2007"),
        ["LGPL-3.0-only"],
        "weak_copyleft",
    ),
    (TITLE.format("GENERAL PUBLIC", "1, February 1989"), ["GPL-1.0-only"], "copyleft"),
    (
        TITLE.format("Free Documentation", "1.3, 3 November 2008"),
        ["GFDL-1.3-only"],
        "copyleft",
    ),
    ('The "Artistic License"\n\nPreamble', ["Artistic-1.0"], "permissive"),
    ("It is not available under CC BY 4.0 or the GPL.", [], "unrecognised"),
    ("They argued about the GPL and Creative Commons.", [], "unrecognised"),
    ("Send a cc by mail.", [], "none"),
    *((text, [], "none") for text in EDGE_CASE_TEXTS),
]

EXPRESSIONS = {
    "MIT AND GPL-3.0-only": "copyleft",
    "MIT OR Apache-2.0": "permissive",
    "GPL-2.0-or-later OR LGPL-2.1-or-later OR MPL-1.1": "weak_copyleft",
    "(MIT OR Apache-2.0) AND CC-BY-NC-4.0": "restricted",
}

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


def plain_scan(text: str | None) -> tuple[list[str], list[str]]:
    """Return the licences and matched sentence names by brute force over all patterns and rules."""
    sentence_names = []
    for sentence in regex.split(
        r"(?<!\bv)\.\s|[!?]\s|\n[^\p{L}\p{N}\n]*\n", (text or "").lower()
    ):
        words = regex.findall(
            r"[\p{L}\p{N}]+", regex.sub(r"(?<=gpl\S*)\+", " or later ", sentence)
        )
        normalised = " ".join(words).replace("licence", "license")
        matched_names = []
        candidates = [
            spec
            for spec in SENTENCES
            if any(cue in sentence for cue in spec.cue.split("|"))
        ]
        for notice in regex.sub(
            FURTHER_LICENSE, r"\n\1 licensed under ", normalised
        ).split("\n"):
            matches = (
                (regex.search(rf"\b{spec.pattern}\b", notice), spec.name)
                for spec in candidates
            )
            matched_names += [
                name
                for _, name in sorted(
                    (match.start(), name) for match, name in matches if match
                )
            ]
        sentence_names += matched_names or [None] * any(map(str.isalpha, sentence))
    symbols = list(sentence_names)
    for rule in RULES:
        for start in range(len(symbols)):
            if tuple(symbols[start : start + len(rule.sentences)]) == rule.sentences:
                symbols[start : start + len(rule.sentences)] = [rule]
    matched_licenses = list(
        dict.fromkeys(symbol.license for symbol in symbols if symbol in RULES)
    )
    granted_licenses = [
        name for name in matched_licenses if name != ALL_RIGHTS_RESERVED
    ]
    return granted_licenses or matched_licenses, list(filter(None, sentence_names))


def test_mixed_notices_match_reference(spark):
    rng = random.Random(9)
    fragments = [text for text, _, _ in CASES if text and len(text) < 2000] + list(
        NOTICES
    )
    fragments += [f"License: {expression}" for expression in EXPRESSIONS] + [
        MIT_NOTICE,
        AS_IS,
    ]
    texts = [
        separator.join(rng.sample(fragments, 3))
        for separator in [" ", "\n\n", ". "] * 100
    ]
    actual = records(with_licenses(make_documents_df(spark, texts)))
    assert [(r["licenses"], r["license_sentences"]) for r in actual] == list(
        map(plain_scan, texts)
    )


def test_preserves_compound_license_expressions(spark):
    texts = [f"// SPDX-License-Identifier: {expression}" for expression in EXPRESSIONS]
    texts.append(
        "Licensed under either the MIT license or, at your option, the GNU GPLv3+."
    )
    actual = records(with_licenses(make_documents_df(spark, texts)))
    expected = [*EXPRESSIONS.items(), ("MIT OR GPL-3.0-or-later", "permissive")]
    assert [
        (row["license_expression"], row["license_category"]) for row in actual
    ] == expected


def test_detects_licenses_from_ordered_sentences(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [text for text, _, _ in CASES]), "licenses", "other"
    )
    result_df = with_licenses(docs_df)
    actual = records(result_df)
    assert [(row["licenses"], row["license_category"]) for row in actual] == [
        c[1:] for c in CASES
    ]
    assert actual[3]["license_sentences"] == ["mit_grant", "mit_notice", "as_is"]
    assert_no_udf_or_shuffle(result_df)
    assert result_df.limit(0).isEmpty()


def test_detects_notices_in_sample_documents(spark, supplied_dir):
    actual_by_id = {
        row["doc_id"]: row
        for row in records(detect_document_licenses(spark, supplied_dir))
    }
    seen = set()
    for doc in load_sample_table("documents"):
        expected = [name for notice, name in NOTICES.items() if notice in doc["text"]]
        assert actual_by_id.pop(doc["doc_id"])["license"] == next(iter(expected), None)
        seen.update(expected)
    assert not actual_by_id and seen == set(NOTICES.values())


def test_every_rule_is_reachable():
    sentence_names = {sentence.name for sentence in SENTENCES}
    for index, rule in enumerate(RULES):
        assert set(rule.sentences) <= sentence_names
        assert not any(
            set(earlier.sentences) <= set(rule.sentences) for earlier in RULES[:index]
        )
