"""Plain-Python statements of the cleaning, parsing and matching rules.

Tests compare the Spark column expressions and joins with these one-row-at-a-time
versions, which follow the rules word for word and favour clarity over speed.
"""

from __future__ import annotations

import codecs
import datetime as dt
import re
import unicodedata

# Spellings the rule names explicitly; other Latin letters lose their marks.
NAMED_SPELLINGS = {"ß": "ss", "œ": "oe", "Œ": "OE", "æ": "ae", "Æ": "AE", "ø": "o", "Ø": "O", "™": "(tm)"}


def fold(text):
    if text is None:
        return None
    out = []
    for ch in text:
        if ch.isascii():
            out.append(ch)
        elif ch in NAMED_SPELLINGS:
            out.append(NAMED_SPELLINGS[ch])
        else:
            out.append("".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c)))
    return "".join(out)


def decode(text):
    """Decode escapes of the UTF-8 bytes; ``None`` marks a malformed value."""
    try:
        return codecs.decode(text.encode("utf-8"), "unicode_escape")
    except UnicodeDecodeError:
        return None


def decode_or_keep(text):
    if text is None:
        return None
    decoded = decode(text)
    return text if decoded is None else decoded


def trim(text):
    return None if text is None else text.strip()


def unquote(text):
    return None if text is None else text.replace('"', "")


def cut(text):
    return None if text is None else text.split(".", 1)[0]


def clean(text):
    folded = fold(text or "")
    decoded = decode(folded)
    step3 = folded if decoded is None else decoded.strip()
    return cut(unquote(step3))


MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august",
          "september", "october", "november", "december"]


def _date(y, m, d):
    try:
        return dt.date(y, m, d) if y > 0 else None
    except ValueError:
        return None


def parse_date(raw):
    """The publication date a raw text spells, trying the three formats in order."""
    s = re.sub(" +", " ", clean(raw))
    m = re.fullmatch(r"(\d{1,2}) ([A-Za-z]+) (\d{4})", s)
    if m and m.group(2).lower() in MONTHS:
        got = _date(int(m.group(3)), MONTHS.index(m.group(2).lower()) + 1, int(m.group(1)))
        if got:
            return got
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", s)
    if m:
        got = _date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
        if got:
            return got
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", s)
    if m:
        return _date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    return None


def mentions(drug_rows, publication_rows):
    """(atccode, journal, date, title) for every drug row named in every publication row."""
    publications = [
        (clean(title), clean(journal).lower(), parse_date(date)) for _id, title, date, journal in publication_rows
    ]
    out = []
    for code, drug in drug_rows:
        name = clean(drug).lower()
        for title, journal, date in publications:
            if name in title.lower():
                out.append((clean(code), journal, date, title))
    return out
