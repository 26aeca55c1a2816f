"""Text cleaning as native Spark column expressions.

Every staging job cleans its text fields with the same five steps, applied
once and in this order:

1. ``fold_ascii``      transliterate to plain ASCII (``é`` to ``e``, ``™`` to ``(tm)``)
2. ``decode_escapes``  decode literal backslash escapes such as ``\\xc3\\xb1``;
                       a malformed escape leaves the value as it was and skips step 3
3. ``trim_whitespace`` remove every kind of whitespace at both ends
4. ``strip_quotes``    delete every double quote
5. ``cut_at_period``   keep the text before the first period

All functions take and return :class:`pyspark.sql.Column` objects and are built
only from Spark SQL built-ins, so they run inside whole-stage code generation and
never leave the JVM.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transliterations that neither Unicode decomposition nor the letter's Unicode
# name yields: ligatures, letters without a base letter, and common symbols.
ASCII_EXPANSIONS = {
    "Æ": "AE", "æ": "ae", "Œ": "OE", "œ": "oe", "ß": "ss", "ẞ": "SS",
    "Þ": "Th", "þ": "th", "Ð": "D", "ð": "d", "ĸ": "q", "Ŋ": "NG", "ŋ": "ng",
    "ı": "i", "ȷ": "j", "Ǝ": "E", "ǝ": "e", "Ə": "E", "ə": "e",
    "™": "(tm)", "©": "(c)", "®": "(r)", "«": "<<", "»": ">>", "±": "+-",
    "×": "x", "÷": "/", "¿": "?", "¡": "!", "°": "deg", "µ": "u", "¼": " 1/4",
    "½": " 1/2", "¾": " 3/4", "‘": "'", "’": "'", "‚": ",", "“": '"', "”": '"',
    "„": ",,", "–": "-", "—": "--", "…": "...", "\u00a0": " ", "•": "*", "·": "*",
    "ª": "a", "º": "o", "¹": "1", "²": "2", "³": "3", "≤": "<=", "≥": ">=",
    "€": "EUR", "£": "PS", "¥": "Y=", "§": "SS", "¶": "P",
}

# Unicode blocks transliterated by rule: the letters of Latin-1 Supplement,
# Latin Extended-A and -B and Latin Extended Additional, the spaces, dashes and
# quotes of General Punctuation, separate accents, ligatures and full-width forms.
_FOLDED_RANGES = ((0x00C0, 0x0250), (0x0300, 0x0370), (0x1E00, 0x1F00), (0x2000, 0x2070), (0xFB00, 0xFB07), (0xFF01, 0xFF5F))

# The letter a Latin character's Unicode name spells: one or two capitals after
# "LETTER" or "LIGATURE", past shape words such as TURNED or SMALL CAPITAL
# ("LATIN SMALL LETTER DB DIGRAPH" spells db, "LATIN CAPITAL LETTER EZH" E).
_NAME_LETTER = re.compile(
    r"^LATIN (?:(CAPITAL|SMALL) )?(?:LETTER|LIGATURE) "
    r"(?:(?:TURNED|REVERSED|SMALL CAPITAL|SCRIPT|CLOSED|OPEN|DOTLESS|BARRED|LONG|SIDEWAYS) )*"
    r"([A-Z]{1,2}\b|[A-Z])"
)


def _ascii_for(ch: str) -> str | None:
    """ASCII spelling of one Latin character, derived from Unicode data."""
    if ch in ASCII_EXPANSIONS:
        return ASCII_EXPANSIONS[ch]
    if unicodedata.combining(ch):
        return ""
    parts = [c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c)]
    base = "".join(ASCII_EXPANSIONS.get(c, c) for c in parts)
    if base and base.isascii():
        return base
    match = _NAME_LETTER.match(unicodedata.name(ch, ""))
    if match:
        letters = match.group(2)
        return letters.capitalize() if match.group(1) == "CAPITAL" else letters.lower()
    return None


@functools.lru_cache(maxsize=1)
def ascii_fold_tables() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """(from_chars, to_chars, expansions) for ``translate`` and ``replace``.

    Characters with a one-character ASCII spelling go to ``translate``; longer
    spellings are applied with ``replace``. Accents of their own come last in
    from_chars, past the end of to_chars, so ``translate`` deletes them.
    """
    singles_from, singles_to, longer, deleted = [], [], [], []
    chars = {chr(cp) for lo, hi in _FOLDED_RANGES for cp in range(lo, hi)} | set(ASCII_EXPANSIONS)
    for ch in sorted(chars):
        spelled = _ascii_for(ch)
        if spelled is None or spelled == ch:
            continue
        if not spelled:
            deleted.append(ch)
        elif len(spelled) == 1:
            singles_from.append(ch)
            singles_to.append(spelled)
        else:
            longer.append((ch, spelled))
    return "".join(singles_from + deleted), "".join(singles_to), tuple(longer)


def is_ascii(col: Column) -> Column:
    """True when every character is ASCII: one byte per character in UTF-8."""
    return F.octet_length(col) == F.length(col)


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def fold_ascii(col: Column) -> Column:
    """Transliterate Latin letters and common symbols to ASCII; null stays null."""
    from_chars, to_chars, longer = ascii_fold_tables()
    spelled = F.create_map(*[F.lit(x) for pair in longer for x in pair])

    def expanded(single: Column) -> Column:
        # Only characters that are still not ASCII once the one-to-one letters
        # are mapped are looked up in the longer spellings.
        parts = F.regexp_extract_all(single, F.lit(r"[\x00-\x7F]+|[^\x00-\x7F]"), 0)
        return F.array_join(F.transform(parts, lambda part: F.when(is_ascii(part), part).otherwise(F.coalesce(spelled[part], part))), "")

    folded = computed_once(F.translate(col, from_chars, to_chars), lambda single: F.when(is_ascii(single), single).otherwise(expanded(single)))
    # Plain ASCII text, the common case, skips the character map entirely.
    return F.when(is_ascii(col), col).otherwise(folded)


# One escape token, or a run of text without a backslash. Octal takes up to
# three digits; ``\N{...}`` is kept whole.
_ESCAPE_TOKEN = (
    r"\\(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}|[0-7]{1,3}|N\{[^}]*\}|[\s\S])"
    r"|[^\\]+"
)
# A malformed escape: a backslash that starts an escape (it ends a run of an odd
# number of backslashes) followed by short hex digits, a code point past
# U+10FFFF, ``\\N`` without a braced name, or the end of the text. Searching for
# one, rather than matching the whole value, keeps the regex engine from
# recursing once per character on long titles.
_MALFORMED = (
    r"(?<!\\)(?:\\\\)*\\(?:x(?![0-9A-Fa-f]{2})|u(?![0-9A-Fa-f]{4})"
    r"|U(?!00(?:0[0-9A-Fa-f]|10)[0-9A-Fa-f]{4})|N(?!\{[^}]+\})|\z)"
)

# Single-character escapes and the characters they stand for.
SIMPLE_ESCAPES = {
    "n": "\n", "t": "\t", "r": "\r", "a": "\x07", "b": "\x08", "f": "\x0c",
    "v": "\x0b", "\\": "\\", "'": "'", '"': '"', "\n": "",
}


def _code_point(hex_digits: Column) -> Column:
    """The character for a hexadecimal code point given as text."""
    return F.decode(F.unhex(F.lpad(hex_digits, 8, "0")), "UTF-32")


def _decode_token(tok: Column) -> Column:
    kind = F.substring(tok, 2, 1)
    simple = F.create_map(*[F.lit(x) for kv in SIMPLE_ESCAPES.items() for x in kv])
    return (
        F.when(~tok.startswith("\\"), tok)
        .when(kind == "x", _code_point(F.substring(tok, 3, 2)))
        .when(kind == "u", _code_point(F.substring(tok, 3, 4)))
        .when(kind == "U", _code_point(F.substring(tok, 3, 8)))
        .when(kind.rlike("^[0-7]$"), _code_point(F.conv(F.substring(tok, 2, 3), 8, 16)))
        .when(simple[kind].isNotNull(), simple[kind])
        .otherwise(tok)
    )


def utf8_bytes_as_latin1(col: Column) -> Column:
    """Read the text's UTF-8 bytes as one character per byte (``é`` to ``Ã©``)."""
    return F.decode(F.encode(col, "UTF-8"), "ISO-8859-1")


def escapes_well_formed(col: Column) -> Column:
    """True when every backslash escape in the value is complete."""
    return ~col.contains("\\") | ~col.rlike(_MALFORMED)


def decode_escapes_unchecked(col: Column) -> Column:
    """Decode escapes of a value already known to be well formed."""
    raw = utf8_bytes_as_latin1(col)
    tokens = F.regexp_extract_all(raw, F.lit(_ESCAPE_TOKEN), 0)
    decoded = F.array_join(F.transform(tokens, _decode_token), "")
    # ASCII text reads the same as its bytes, so only other text is re-read.
    return F.when(col.contains("\\"), decoded).when(is_ascii(col), col).otherwise(raw)


def decode_escapes(col: Column) -> Column:
    """Decode literal backslash escapes, reading the text as its UTF-8 bytes.

    ``\\xNN``, ``\\uNNNN``, ``\\UNNNNNNNN`` and octal escapes become the character
    with that code, one-letter escapes their character, unknown escapes stay as
    written. A value with a malformed escape is returned unchanged. ``\\N{name}``
    is kept as written: Spark has no Unicode name lookup.
    """
    return F.when(escapes_well_formed(col), decode_escapes_unchecked(col)).otherwise(col)


# Every whitespace character, as Python's str.isspace() defines it: ASCII tab to
# carriage return, the separators 28-31, space, NEL and the Unicode spaces.
WHITESPACE = "".join(chr(cp) for cp in range(0x3001) if chr(cp).isspace())


def trim_whitespace(col: Column) -> Column:
    """Remove leading and trailing whitespace of every kind; inner text kept."""
    return F.btrim(col, F.lit(WHITESPACE))


def strip_quotes(col: Column) -> Column:
    """Delete every U+0022 double quote."""
    return F.replace(col, F.lit('"'), F.lit(""))


def cut_at_period(col: Column) -> Column:
    """Keep the text before the first period (the whole text if there is none)."""
    return F.substring_index(col, ".", 1)


def clean_uncut(col: Column) -> Column:
    """The cleaning of ``clean`` without its last step, the cut at the first period; never null."""
    text = F.coalesce(col, F.lit(""))
    decoded = computed_once(
        fold_ascii(text), lambda folded: F.when(escapes_well_formed(folded), trim_whitespace(decode_escapes_unchecked(folded))).otherwise(folded)
    )
    # Most text is ASCII without escapes, which the first two steps leave as it is.
    decoded = F.when(is_ascii(text) & ~text.contains("\\"), trim_whitespace(text)).otherwise(decoded)
    # The outer coalesce changes no value: it lets the optimizer see that the
    # result is never null, so no null check on it is inferred and pushed down
    # to the scan, where it would clean every value a second time.
    return F.coalesce(strip_quotes(decoded), F.lit(""))


def clean(col: Column) -> Column:
    """The five-step cleaning of every staged text field; never null.

    Null counts as ''. Applying it twice can change a value, so each field is
    cleaned exactly once.
    """
    return F.coalesce(cut_at_period(clean_uncut(col)), F.lit(""))
