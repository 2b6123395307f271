"""Non-ASCII letters, grouped into substitution alphabets for pseudonymisation."""

from collections import defaultdict
from functools import cache
from unicodedata import ucd_3_2_0 as unicode_3_2


@cache
def wide_alphabets() -> tuple[str, ...]:
    """Return each script's alphabets as strings, separating letters with and without a one-to-one uppercase mapping.

    Only lowercase and caseless letters of the Unicode 3.2 Basic Multilingual Plane are used. The version is pinned
    to keep pseudonyms stable across runtimes.
    """
    alphabets = defaultdict(list)
    for letter in filter(str.isalpha, map(chr, range(0x80, 0x10000))):
        if unicode_3_2.category(letter) in ("Ll", "Lo") and letter.lower() == letter:
            uppercase = letter.upper()
            has_uppercase = (
                len(uppercase) == 1
                and unicode_3_2.category(uppercase) == "Lu"
                and uppercase.lower() == letter
            )
            alphabets[unicode_3_2.name(letter).split()[0], has_uppercase].append(letter)
    return tuple("".join(letters) for letters in alphabets.values() if len(letters) > 1)
