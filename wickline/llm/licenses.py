"""Sentence-level licence detection using only built-in Spark SQL functions.

Implements German, Manabe and Inoue, "A sentence-matching method for automatic license
identification of source code files" (2010). Sentences are normalised and mapped to known sentence
ids, then ordered rules map sequences of ids to licences.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.expressions import compute_once, map_lookup, with_struct_fields
from wickline.llm.license_rules import (
    ALL_RIGHTS_RESERVED,
    CATEGORIES,
    FURTHER_LICENSE,
    MENTION,
    MENTION_CUE,
    OR_ELSE,
    RULES,
    SENTENCES,
    Rule,
    SentencePattern,
)

NO_LICENSE, UNRECOGNISED = "none", "unrecognised"

# Fallback ids for unmatched sentences: those that mention a licence, and all others.
_UNKNOWN, _PROSE = "unknown", "prose"

# Don't split on a single line break (licence texts are wrapped) or on the full stop in "v. 2".
_SENTENCE_END = r"[.!?](?<!\bv\.)\s|\n[^\p{L}\p{N}\n]*+\n"


def with_licenses(
    docs: DataFrame,
    sentences: Sequence[SentencePattern] = SENTENCES,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Detect licences in each row's full `text`, without a shuffle, and add these columns:

    - `licenses`: the distinct licences, in order of appearance. "All rights reserved" is included
      only if no licence is granted, since it usually precedes a grant.
    - `license_expression`: the licences as an SPDX expression, or null. Licences offered as
      alternatives are joined by OR, and all others by AND.
    - `license_category`: the most restrictive category, using the most permissive licence of each
      OR group. With no licence, `unrecognised` if there are unknown sentences, otherwise `none`.
    - `license_sentences`: the ids of the matched sentences, in order.
    - `unknown_sentences`: the number of unmatched sentences that mention a licence and need review.

    A null or empty text has no licence. Returns one row per input row, so duplicates are preserved
    and empty input gives empty output. Existing columns with the output names are overwritten.
    """
    # Skip the "or" cue: it is common in prose and only matters between licences with their own cues.
    cues = {
        MENTION_CUE,
        *(sentence.cue for sentence in sentences if sentence.name != OR_ELSE),
    }

    def tag_sentences(text: Column) -> Column:
        """Return the concatenated ids of all sentences, e.g. `<prose><mit_grant><mit_notice>`."""
        segments = F.filter(
            F.split(text, _SENTENCE_END), lambda segment: segment.rlike(r"\p{L}")
        )
        tags = F.transform(
            segments, lambda segment: _match_sentence_ids(segment, cues, sentences)
        )
        return F.when(_contains_any_cue(text, cues), F.array_join(tags, "")).otherwise(
            ""
        )

    sentence_ids = compute_once(F.lower("text"), tag_sentences)
    return with_struct_fields(
        docs, compute_once(sentence_ids, lambda ids: _findings(ids, rules))
    )


def _contains_any_cue(text: Column, cues: set[str]) -> Column:
    return reduce(
        or_, (text.contains(cue) for cue in sorted({*"|".join(cues).split("|")}))
    )


def _match_sentence_ids(
    segment: Column, cues: set[str], sentences: Sequence[SentencePattern]
) -> Column:
    """Return the ids for a lower-case sentence, which may hold several notices without full stops."""
    patterns_by_cue = defaultdict(list)
    for sentence in sentences:
        patterns_by_cue[sentence.cue].append(sentence)

    def tag_notice(notice: Column) -> Column:
        def locate_pattern(sentence: SentencePattern) -> Column:
            position = F.regexp_instr(notice, F.lit(rf"\b{sentence.pattern}\b"))
            return F.struct(
                position.alias("at"), F.lit(f"<{sentence.name}>").alias("tag")
            )

        candidates = (
            F.when(
                _contains_any_cue(segment, {cue}),
                F.array(*map(locate_pattern, patterns)),
            )
            for cue, patterns in patterns_by_cue.items()
        )
        matches = F.filter(
            F.flatten(F.array_compact(F.array(*candidates))), lambda x: x.at > 0
        )
        return F.array_join(F.array_distinct(F.sort_array(matches).tag), "")

    def tag_segment(text: Column) -> Column:
        notices = F.split(
            F.regexp_replace(text, FURTHER_LICENSE, "\n$1 licensed under "), "\n"
        )
        tags = F.array_join(F.transform(notices, tag_notice), "")
        fallback = F.when(text.rlike(MENTION), f"<{_UNKNOWN}>").otherwise(f"<{_PROSE}>")
        return compute_once(
            tags, lambda ids: F.when(ids != "", ids).otherwise(fallback)
        )

    expanded = F.regexp_replace(
        segment, r"(?<=[\dl])\+(?<=(?:gpl|gfdl).{0,6})", " or later "
    )
    cleaned = F.trim(F.regexp_replace(expanded, r"[^\p{L}\p{N}]+", " "))
    normalised = F.replace(cleaned, F.lit("licence"), F.lit("license"))
    sentence_ids = F.when(
        _contains_any_cue(segment, cues), compute_once(normalised, tag_segment)
    )
    return sentence_ids.otherwise(f"<{_PROSE}>")


def _findings(sentence_ids: Column, rules: Sequence[Rule]) -> Column:
    rule_patterns = F.lit(
        ["".join(f"<{name}>" for name in rule.sentences) for rule in rules]
    )
    replacements = F.lit([f"[{rule.license}]" for rule in rules])
    rewritten = F.aggregate(
        F.sequence(F.lit(0), F.lit(len(rules) - 1)),
        sentence_ids,
        lambda acc, index: F.replace(acc, rule_patterns[index], replacements[index]),
    )
    joined = F.regexp_replace(
        rewritten, rf"\](?<!{ALL_RIGHTS_RESERVED}.)<{OR_ELSE}>\[", " OR "
    )
    annotated = F.when(sentence_ids != "", joined).otherwise("")
    known_ids = F.regexp_extract_all(
        sentence_ids, F.lit(f"<(?!{_PROSE}>|{_UNKNOWN}>)([^>]+)>")
    )
    unknown_count = F.regexp_count(sentence_ids, F.lit(f"<{_UNKNOWN}>"))
    ranks = {rule.license: CATEGORIES.index(rule.category) for rule in rules}

    def get_min_rank(or_group: Column) -> Column:
        return F.array_min(F.transform(or_group, lambda name: map_lookup(ranks, name)))

    def build_output_struct(matched: Column) -> Column:
        granted = F.array_remove(matched, ALL_RIGHTS_RESERVED)
        terms = F.when(F.size(granted) > 0, granted).otherwise(matched)
        or_groups = F.transform(terms, lambda term: F.split(term, " OR "))
        bracketed = F.transform(
            terms, lambda term: F.regexp_replace(term, ".+ OR .+", "($0)")
        )
        conjunction = F.when(F.size(terms) > 1, F.array_join(bracketed, " AND "))
        rank = F.array_max(F.transform(or_groups, get_min_rank))
        fallback = F.when(unknown_count > 0, UNRECOGNISED).otherwise(NO_LICENSE)
        return F.struct(
            F.array_distinct(F.flatten(or_groups)).alias("licenses"),
            conjunction.otherwise(F.get(terms, 0)).alias("license_expression"),
            F.coalesce(F.get(F.lit(list(CATEGORIES)), rank), fallback).alias(
                "license_category"
            ),
            known_ids.alias("license_sentences"),
            unknown_count.alias("unknown_sentences"),
        )

    matched = F.array_distinct(F.regexp_extract_all(annotated, F.lit(r"\[([^\]]+)\]")))
    return compute_once(matched, build_output_struct)
