"""Sentence patterns for the licence scanner, and the rules that map them to licences.

Patterns are matched against normalised sentences: lower-case letters and digits, with everything
else collapsed to a single space. The wording comes from the licence texts and their standard
notices, and licences are named by their SPDX identifiers.
"""

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "reserved",
)
PUBLIC_DOMAIN, PERMISSIVE, WEAK_COPYLEFT, COPYLEFT, RESTRICTED, RESERVED = CATEGORIES

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


@dataclass(frozen=True)
class SentencePattern:
    """A regex for one variant of a known sentence, evaluated only where its `cue` occurs.

    The cue is a prefilter: one or more substrings of the lower-cased text, separated by `|`.
    """

    name: str
    cue: str
    pattern: str


@dataclass(frozen=True)
class Rule:
    """Identifies a licence when the given sentences occur consecutively."""

    license: str
    category: str
    sentences: tuple[str, ...]


# Sentence identifier that marks the licences before and after it as alternatives.
OR_ELSE = "or_else"

# Pattern and cue that flag a sentence as licence-related even if it matches no known pattern.
MENTION = (
    r"\b(?:licens|[al]?gpl(?![a-uw-z])|gfdl\b|cc0\b|creative commons|public domain)"
)
MENTION_CUE = "licen|gpl|gfdl|cc0|creative|public domain"

_NEGATION = "(?:not|never|no longer|n t) (?:be )?"
_LEAD_IN = (
    f"(?<!{_NEGATION})"
    "(?:(?:licensed|released|distributed|published|provided|available|covered|modify it"
    "|modify this document) (?:to you )?(?:under|by)"
    "|subject to|governed by|^license|license identifier) "
)
_ARTICLE = "(?:either (?:of )?)?(?:the terms (?:and conditions )?of )?(?:the |an? )?"
_UNDER = _LEAD_IN + _ARTICLE
_NOT_NEGATED = f"(?<!{_NEGATION}[a-z]{{1,11}} under (?:the |an? )?)"
# A title is a licence name on its own or followed by a date.
_TITLE_END = r"(?: license)?(?=$| (?:\d+ )?[a-z]+ (?:19|20)\d\d\b)"
_VERSION = "(?:license )?(?:either )?(?:version |v ?)?"
_OR_LATER = "or (?:at your option )?(?:any )?later"

# Matches where a notice continues with another licence. The scanner starts a new sentence there.
FURTHER_LICENSE = (
    rf" (and|or)(?<=\b{_LEAD_IN}.{{1,200}}) (?:at your option )?(?:under )?(?={_ARTICLE}"
    r"(?:[al]?gpl|gfdl|gnu|apache|artistic|boost|bs[dl]|cc0?|creative|eclipse|[em]pl|isc|mit"
    r"|mozilla|unlicense|zlib)(?:\b|v?\d))"
)

# Licences that notices refer to by name: (identifier, category, cue, pattern).
_NAMED_LICENSES = (
    ("Apache-2.0", PERMISSIVE, "apache", f"apache (?:software )?{_VERSION}2(?: 0)?"),
    ("Artistic-1.0", PERMISSIVE, "licen", f"artistic (?!{_VERSION}2)(?:license|1 0)"),
    ("Artistic-2.0", PERMISSIVE, "licen", f"artistic {_VERSION}2(?: 0)?"),
    ("BSD-2-Clause", PERMISSIVE, "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    (
        "BSD-3-Clause",
        PERMISSIVE,
        "bsd",
        "(?:bsd 3 clause|3 clause bsd|(?:new|modified) bsd)",
    ),
    ("BSL-1.0", PERMISSIVE, "licen", "(?:boost software license|bsl 1 0)"),
    ("CC0-1.0", PUBLIC_DOMAIN, "cc0", "(?:creative commons )?cc0"),
    ("EPL-2.0", WEAK_COPYLEFT, "licen", f"(?:eclipse public|epl) {_VERSION}2 0"),
    ("ISC", PERMISSIVE, "licen", "isc"),
    (
        "MIT",
        PERMISSIVE,
        "licen|under mit|under the mit",
        "(?:mit(?! 0| no attribution)|expat)",
    ),
    ("MIT-0", PERMISSIVE, "licen", "mit (?:0|no attribution)"),
    ("MPL-1.1", WEAK_COPYLEFT, "licen", f"(?:mozilla public|mpl) {_VERSION}1 1"),
    ("MPL-2.0", WEAK_COPYLEFT, "licen", f"(?:mozilla public|mpl) {_VERSION}2 0"),
    ("Unlicense", PUBLIC_DOMAIN, "licen", "unlicense"),
    ("Zlib", PERMISSIVE, "licen", "zlib"),
)

# GNU licences: (short name, category, long name pattern, versions).
_GNU_LICENSES = (
    ("AGPL", COPYLEFT, "affero general public", ("3.0",)),
    ("GFDL", COPYLEFT, "free documentation", ("1.1", "1.2", "1.3")),
    ("GPL", COPYLEFT, "general public", ("1.0", "2.0", "3.0")),
    ("LGPL", WEAK_COPYLEFT, "(?:lesser|library) general public", ("2.0", "2.1", "3.0")),
)

# Creative Commons licences, their versions, and the long forms of their terms.
_CC_LICENSES = {
    "BY": PERMISSIVE,
    "BY-SA": COPYLEFT,
    "BY-ND": RESTRICTED,
    "BY-NC": RESTRICTED,
    "BY-NC-SA": RESTRICTED,
    "BY-NC-ND": RESTRICTED,
}
_CC_CUE = "cc by|cc-by|cc_by|creative"
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
_CC_TERMS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
    "SA": "(?:sa|share ?alike)",
}

# Sentences from full licence texts, plus others that the rules depend on.
_CLAUSES = (
    SentencePattern(
        "mit_grant", "permission", "permission is hereby granted free of charge to any"
    ),
    SentencePattern(
        "mit_notice",
        "permission",
        "this permission notice shall be included in all copies",
    ),
    SentencePattern(
        "isc_grant",
        "permission",
        "permission to use copy modify and(?: or)? distribute this software for any purpose"
        " with or without fee is hereby granted",
    ),
    SentencePattern(
        "isc_notice", "permission", "this permission notice appear in all copies"
    ),
    SentencePattern(
        "bsd_grant", "redistribut", "redistribution and use in source and binary forms"
    ),
    SentencePattern(
        "bsd_source", "redistribut", "redistributions of source code must retain"
    ),
    SentencePattern(
        "bsd_binary", "redistribut", "redistributions in binary form must reproduce"
    ),
    SentencePattern(
        "bsd_advertising",
        "software",
        "all advertising materials mentioning features or use",
    ),
    SentencePattern(
        "bsd_endorsement",
        "permission",
        "be used to endorse or promote products derived",
    ),
    SentencePattern(
        "zlib_grant",
        "permission",
        "permission is granted to anyone to use this software",
    ),
    SentencePattern(
        "zlib_origin",
        "software",
        "the origin of this software must not be misrepresented",
    ),
    SentencePattern(
        "unencumbered",
        "software",
        "unencumbered software released into the public domain",
    ),
    SentencePattern(
        "as_is", "software", "software is provided (?:by .{1,200}? )?as is"
    ),
    SentencePattern("or_later", "licen|gpl|gfdl", _OR_LATER),
    SentencePattern(OR_ELSE, "or", "^or(?= licensed under)"),
    SentencePattern("rights_reserved", "reserved", "all rights reserved"),
)

_FULL_TEXT_RULES = (
    Rule(
        "BSD-4-Clause",
        PERMISSIVE,
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_advertising", "bsd_endorsement"),
    ),
    Rule(
        "BSD-3-Clause",
        PERMISSIVE,
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_endorsement"),
    ),
    Rule("BSD-2-Clause", PERMISSIVE, ("bsd_grant", "bsd_source", "bsd_binary")),
    Rule("MIT", PERMISSIVE, ("mit_grant", "mit_notice")),
    Rule("MIT-0", PERMISSIVE, ("mit_grant", "as_is")),
    Rule("ISC", PERMISSIVE, ("isc_grant", "isc_notice")),
    Rule("0BSD", PERMISSIVE, ("isc_grant", "as_is")),
    Rule("Zlib", PERMISSIVE, ("zlib_grant", "zlib_origin")),
    Rule("Unlicense", PUBLIC_DOMAIN, ("unencumbered",)),
)


def _build_notice_rules() -> tuple[list[SentencePattern], list[Rule]]:
    """Build the sentence patterns and rules for notices that apply a licence by name."""
    sentences, rules = [], []

    def register_notice(license_id: str, cue: str, pattern: str) -> str:
        sentences.append(SentencePattern(f"under_{license_id.lower()}", cue, pattern))
        return sentences[-1].name

    def build_notice_pattern(name_pattern: str) -> str:
        return f"(?:{_UNDER}{name_pattern}|^(?:the )?{name_pattern}{_TITLE_END})"

    for license_id, category, cue, name_pattern in _NAMED_LICENSES:
        rules.append(
            Rule(
                license_id,
                category,
                (register_notice(license_id, cue, build_notice_pattern(name_pattern)),),
            )
        )
    for short_name, category, long_name, versions in _GNU_LICENSES:
        short_lower, cue = short_name.lower(), f"licen|{short_name.lower()}"
        name_pattern = f"(?:gnu )?(?:{long_name} license|{short_lower})"
        version_prefix = f"(?: {short_lower})?(?: as published by the free software foundation)? ?{_VERSION}"
        for version in versions:
            license_id = f"{short_name}-{version}"
            version_pattern = version.replace(".0", r"(?: 0|(?! [1-9]\b))").replace(
                ".", " "
            )
            sentence_id = register_notice(
                license_id,
                cue,
                build_notice_pattern(name_pattern + version_prefix + version_pattern),
            )
            rules.append(
                Rule(f"{license_id}-or-later", category, (sentence_id, "or_later"))
            )
            rules.append(Rule(f"{license_id}-only", category, (sentence_id,)))
        # GNU licences let the licensee choose any version if the notice does not specify one.
        sentence_id = register_notice(
            short_name,
            cue,
            rf"{_UNDER}{name_pattern}(?!{version_prefix}[1-3]\b| instead)",
        )
        rules.append(
            Rule(f"{short_name}-{versions[0]}-or-later", category, (sentence_id,))
        )
    any_term = "|".join(_CC_TERMS[term] for term in ("NC", "ND", "SA"))
    for terms, category in _CC_LICENSES.items():
        terms_pattern = " ".join(_CC_TERMS[term] for term in terms.split("-"))
        name_pattern = f"(?:creative commons |cc ){{1,2}}{terms_pattern}"
        for version in _CC_VERSIONS:
            license_id, version_pattern = f"CC-{terms}-{version}", version.replace(
                ".", " "
            )
            sentence_id = register_notice(
                license_id,
                version,
                f"{_NOT_NEGATED}{name_pattern} {_VERSION}{version_pattern}",
            )
            rules.append(Rule(license_id, category, (sentence_id,)))
        # Attribution lines name these licences without a lead-in, but "cc by" alone is also plain English.
        prefix = _UNDER if terms == "BY" else _NOT_NEGATED
        unversioned_pattern = (
            rf"{prefix}{name_pattern}(?! (?:{any_term}|{_VERSION}[1-4] [05])\b)"
        )
        sentence_id = register_notice(f"CC-{terms}", _CC_CUE, unversioned_pattern)
        rules.append(Rule(f"LicenseRef-CC-{terms}", category, (sentence_id,)))
    return sentences, rules


_NOTICES, _NOTICE_RULES = _build_notice_rules()

SENTENCES = (*_CLAUSES, *_NOTICES)

# A rule consumes the sentences it matches, so when two rules share a prefix the longer must come first.
RULES = (
    *_FULL_TEXT_RULES,
    *_NOTICE_RULES,
    Rule(ALL_RIGHTS_RESERVED, RESERVED, ("rights_reserved",)),
)
