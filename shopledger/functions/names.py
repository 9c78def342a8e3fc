"""Client name normalization for matching regardless of case, word order or alphabet."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cyrillic and accented letters that map to one ASCII letter. The hard and soft signs are dropped.
_CHAR_TRANSLITERATIONS = {
    "абвгдеёзийклмнопрстуфхыэ": "abvgdeeziiklmnoprstufhie",
    "áàâäãåçéèêëíìîïñóòôöõúùûüý": "aaaaaaceeeeiiiinooooouuuuy",
    "ъь": "",
}
# Multi-letter Cyrillic transliterations, followed by phonetic normalization of Latin spellings.
_SPELLING_REPLACEMENTS = {
    "ж": "zh",
    "ц": "ts",
    "ч": "ch",
    "ш": "sh",
    "щ": "shch",
    "ю": "yu",
    "я": "ya",
    "kh": "h",
    "x": "ks",
    "w": "v",
    "ye": "e",
    "y": "i",
}
_BRACKETED_NOTE = r"\([^)]*+\)?"
_TRAILING_NOTE = r"(?s)\A(\P{L}*+\p{L}++\P{L}++\p{L}[^,;\n]*+).*"


def tokenize_name(name: str) -> Column:
    """Split a name into a sorted array of normalized tokens.

    Delivery notes are stripped first. A note is any text in parentheses, or any text after a
    comma, semicolon or line break that follows at least two words.
    """
    text = F.regexp_replace(F.lower(name), _BRACKETED_NOTE, " ")
    text = F.regexp_replace(text, _TRAILING_NOTE, "$1")
    text = F.translate(
        text, "".join(_CHAR_TRANSLITERATIONS), "".join(_CHAR_TRANSLITERATIONS.values())
    )
    for spelling, replacement in _SPELLING_REPLACEMENTS.items():
        text = F.replace(text, F.lit(spelling), F.lit(replacement))
    unaccented = F.regexp_replace(text, r"\p{M}+", "")
    return F.sort_array(F.regexp_extract_all(unaccented, F.lit(r"\p{L}+"), 0))
