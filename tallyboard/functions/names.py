"""Normalize personal names for fuzzy matching across accents, scripts and typos."""

import unicodedata
from collections.abc import Mapping, Sequence
from functools import cache
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyboard.functions.columns import ColumnLike

# Common Latin transliteration of the Russian alphabet.
CYRILLIC = dict(
    zip(
        "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
        "a,b,v,g,d,e,e,zh,z,i,y,k,l,m,n,o,p,r,s,t,u,f,kh,ts,ch,sh,shch,,y,,e,yu,ya".split(
            ","
        ),
        strict=True,
    )
)
# Common Latin transliteration of the Greek alphabet.
GREEK = dict(
    zip(
        "αβγδεζηθικλμνξοπρσςτυφχψω",
        "a,v,g,d,e,z,i,th,i,k,l,m,n,x,o,p,r,s,s,t,y,f,ch,ps,o".split(","),
        strict=True,
    )
)
# Latin letters with no Unicode decomposition into a base letter and a combining mark.
SPECIAL_LATIN = dict(ß="ss", æ="ae", ð="d", ø="o", þ="th", đ="d", ı="i", ł="l", œ="oe")
# Common alternative transliterations of some letters and Greek diphthongs.
DIGRAPHS = dict(
    ä="ae", å="aa", ö="oe", ø="oe", ü="ue", ου="ou", ού="ou", αυ="av", αύ="av", ευ="ev"
)

# Unicode blocks containing accented Latin and Greek letters.
_ACCENTED_BLOCKS = (range(0x00C0, 0x0250), range(0x0370, 0x0400), range(0x1E00, 0x1F00))

WILDCARD = "*"
_NON_LETTER_PATTERN = r"[^\p{L}\p{M}]"


@cache
def _build_transliteration_map() -> dict[str, str]:
    unaccented = {letter: letter for letter in ascii_lowercase} | GREEK
    letters = (chr(code) for block in _ACCENTED_BLOCKS for code in block)
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0] for letter in letters
    }
    accented = {
        letter: unaccented[base]
        for letter, base in base_letters.items()
        if base in unaccented
    }
    return accented | SPECIAL_LATIN | CYRILLIC


def latin_name_variants(
    first_name: ColumnLike,
    last_name: ColumnLike,
    conventions: Sequence[Mapping[str, str]],
) -> Column:
    """Return the distinct lowercase Latin variants of a full name, without accents or punctuation.

    Each convention overrides the spelling of some letters. The rest are stripped of accents or use
    the default transliteration. For example, ``{}`` gives ``bjorn``; ``DIGRAPHS`` gives ``bjoern``.
    """
    parts = [
        F.regexp_replace(F.lower(part), _NON_LETTER_PATTERN, "")
        for part in (first_name, last_name)
    ]
    name = F.concat(parts[0], F.lit(" "), parts[1])
    variants = [
        _transliterate(
            name,
            {unicodedata.normalize("NFD", key): overrides[key] for key in overrides}
            | dict(overrides),
        )
        for overrides in conventions
    ]

    def normalize_variant(variant: Column) -> Column:
        return _transliterate(
            F.regexp_replace(variant, r"\p{M}", ""), _build_transliteration_map()
        )

    return F.array_distinct(F.transform(F.array(*variants), normalize_variant))


def _transliterate(name: Column, replacements: Mapping[str, str]) -> Column:
    char_map = {}
    for letters in sorted(replacements, key=len, reverse=True):
        if len(letters) == len(replacements[letters]) == 1:
            char_map[letters] = replacements[letters]
        else:
            name = F.replace(name, F.lit(letters), F.lit(replacements[letters]))
    return F.translate(name, "".join(char_map), "".join(char_map.values()))


def _edit_hashes(name_col: str, length: int, replacement: str) -> Column:
    """Hash the name variants produced by replacing ``length`` characters at each position ``i``.

    Hashing keeps each entry at a fixed size, even for very long names.
    """
    edit_expr = f"overlay({name_col} PLACING {replacement} FROM i FOR {length})"
    return F.expr(
        f"transform(sequence(1, length({name_col}) + 1 - {length}), i -> md5({edit_expr}))"
    )


def wildcard_hashes(name_col: str) -> Column:
    """Hash a name and every variant of it with one character replaced by ``WILDCARD``."""
    return F.array_append(_edit_hashes(name_col, 1, f"'{WILDCARD}'"), F.md5(name_col))


def typo_correction_hashes(name_col: str) -> dict[str, Column]:
    """Return the hashes of candidate corrections for each type of typo.

    A name is one typo away from another if and only if one of these hashes is in the other's
    ``wildcard_hashes``, so fuzzy matches can be found with an equi-join.
    """
    return {
        "missing_letter": _edit_hashes(name_col, 0, f"'{WILDCARD}'"),
        "extra_letter": _edit_hashes(name_col, 1, "''"),
        "swapped_letters": _edit_hashes(
            name_col, 2, f"reverse(substr({name_col}, i, 2))"
        ),
        "wrong_letter": _edit_hashes(name_col, 1, f"'{WILDCARD}'"),
    }
