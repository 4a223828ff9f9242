"""Unicode script (writing system) detection for the letters of a text."""

import string
import unicodedata
from collections import Counter
from functools import cache

_ASCII = bytes(range(128))
_ALL_BUT_ASCII_LETTERS = bytes(set(range(256)) - set(string.ascii_letters.encode()))


@cache
def _get_script(character: str) -> str | None:
    """Return the first word of a letter's Unicode name, such as LATIN, CYRILLIC or CJK."""
    return (
        unicodedata.name(character, "OTHER").split()[0] if character.isalpha() else None
    )


def script_shares(text: bytes) -> dict[str, float]:
    """Return the fraction of letters in each script for a UTF-8 text."""
    script_counts = Counter(LATIN=len(text.translate(None, _ALL_BUT_ASCII_LETTERS)))
    for character, count in Counter(
        text.translate(None, _ASCII).decode(errors="ignore")
    ).items():
        script_counts[_get_script(character)] += count
    del script_counts[None]
    return {
        script: count / script_counts.total()
        for script, count in script_counts.items()
        if count
    }
