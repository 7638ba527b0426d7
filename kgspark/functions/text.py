"""String functions as native Column expressions (no Python per row).

Accent folding uses ``translate`` with a table derived at import time from Unicode canonical
decompositions of all letters, plus removal of combining marks, so it runs
inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it, in Java regex syntax.
_WS_CLASS = r"[\s\p{Z}\x{1C}-\x{1F}]"


def _build_fold_table() -> tuple[str, str]:
    """Pairs (precomposed letter, base letter) for letters whose canonical decomposition is a
    single base character followed by combining marks."""
    src, dst = [], []
    for ch in map(chr, range(0x00C0, 0x20000)):
        dec = unicodedata.normalize("NFD", ch)
        if len(dec) > 1 and all(unicodedata.category(c)[0] == "M" for c in dec[1:]):
            src.append(ch)
            dst.append(dec[0])
    return "".join(src), "".join(dst)


_FOLD_FROM, _FOLD_TO = _build_fold_table()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_cast(c: Column | str, to: str) -> Column:
    """Cast that gives NULL instead of failing (ANSI mode) on a bad value."""
    return _col(c).try_cast(to)


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (tabs, line breaks, no-break spaces)."""
    return F.regexp_replace(_col(c), rf"(?U)^{_WS_CLASS}+|{_WS_CLASS}+$", "")


def collapse_ws(c: Column | str) -> Column:
    """Replace every run of white space with one space."""
    return F.regexp_replace(_col(c), rf"(?U){_WS_CLASS}+", " ")


def strip_accents(c: Column | str) -> Column:
    """Remove accents: canonical decomposition with the combining marks dropped."""
    return F.regexp_replace(F.translate(_col(c), _FOLD_FROM, _FOLD_TO), r"\p{M}+", "")


def fold(c: Column | str) -> Column:
    """Matching key: trimmed, lower-cased, accent-free, white space collapsed."""
    return collapse_ws(strip_accents(F.lower(trim_ws(c))))


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or white-space-only text."""
    c = _col(c)
    return c.isNull() | (trim_ws(c) == "")


def title_case(c: Column | str) -> Column:
    """Upper-case first letter and lower-case rest for each space-separated word."""
    return F.initcap(_col(c))


def normalize_text(c: Column | str, case: str = "lower", fold_accents: bool = True) -> Column:
    """Trim, collapse white space, change case (``lower``, ``title`` or ``keep``), optionally fold accents."""
    out = collapse_ws(trim_ws(c))
    if case == "lower":
        out = F.lower(out)
    elif case == "title":
        out = title_case(out)
    if fold_accents:
        out = strip_accents(out)
    return out


def replace_words(c: Column | str, words: dict[str, str]) -> Column:
    """Replace whole space-separated words, compared case-insensitively, by fixed text."""
    out = _col(c)
    for word, repl in words.items():
        esc = "".join("\\" + ch if not ch.isalnum() else ch for ch in word)
        out = F.regexp_replace(out, rf"(?iu)(?<=^| ){esc}(?= |$)", repl)
    return out


def replace_text(c: Column | str, rules: list[tuple[str, str, bool]]) -> Column:
    """Ordered replacements; each rule is (pattern, replacement, is_regex)."""
    out = _col(c)
    for pat, repl, is_regex in rules:
        out = F.regexp_replace(out, pat, repl) if is_regex else F.replace(out, F.lit(pat), F.lit(repl))
    return out


def text_matches(c: Column | str, pattern: str, mode: str = "contains", ignore_case: bool = True) -> Column:
    """``contains``, ``startswith``, ``regex`` or ``equals`` test, optionally case-insensitive."""
    c = _col(c)
    if mode == "regex":
        return c.rlike(("(?i)" if ignore_case else "") + pattern)
    lhs, rhs = (F.lower(c), pattern.lower()) if ignore_case else (c, pattern)
    if mode == "contains":
        return lhs.contains(rhs)
    if mode == "startswith":
        return lhs.startswith(rhs)
    return lhs == F.lit(rhs)


def hash_key(c: Column | str, fold_enye: bool = False) -> Column:
    """MD5 hex of the trimmed, lower-cased text with the vowel accents á à ä â (and the same
    marks on e, i, o, u) replaced by the bare vowel; ñ and ç are kept unless ``fold_enye``."""
    src, dst = "áàäâéèëêíìïîóòöôúùüû", "aaaaeeeeiiiioooouuuu"
    if fold_enye:
        src, dst = src + "ñç", dst + "nc"
    return F.md5(F.translate(F.lower(trim_ws(c)), src, dst))


def classify_keywords(c: Column | str, rules: list[tuple[str, list[str]]], default: str) -> Column:
    """The first category with a keyword occurring in the folded text, else ``default``."""
    text = strip_accents(F.lower(_col(c)))
    out = F.lit(default)
    for category, keywords in reversed(rules):
        hit = F.lit(False)
        for kw in keywords:
            hit = hit | text.contains(kw)
        out = F.when(F.coalesce(hit, F.lit(False)), F.lit(category)).otherwise(out)
    return out


def join_parts(parts: list[Column | str], sep: str) -> Column:
    """The trimmed parts that are not blank, joined with ``sep``; NULL when none is left."""
    joined = F.concat_ws(sep, *(F.when(~is_blank(part), trim_ws(part)) for part in parts))
    return F.when(joined != "", joined)


def split_part_at(c: Column | str, sep: str, index: int) -> Column:
    """Element ``index`` of the split text (negative counts from the end), NULL when absent."""
    parts = F.split(_col(c), sep)
    if index >= 0:
        return F.try_element_at(parts, F.lit(index + 1))
    return F.try_element_at(parts, F.lit(index))


def fixed_width(c: Column | str, widths: list[int]) -> list[Column]:
    """Fixed-width parts of a text; shorter text gives shorter or empty parts."""
    c = _col(c)
    out, pos = [], 1
    for w in widths:
        out.append(F.substring(c, pos, w))
        pos += w
    return out


def format_phone(c: Column | str) -> Column:
    """A nine-digit phone number (after removing spaces, dots and dashes) grouped in threes;
    other values are kept as they are."""
    digits = F.regexp_replace(_col(c), r"[\s.\-]", "")
    grouped = F.regexp_replace(digits, r"^(\d{3})(\d{3})(\d{3})$", "$1 $2 $3")
    return F.when(digits.rlike(r"^\d{9}$"), grouped).otherwise(_col(c))


def with_scheme(c: Column | str, scheme: str = "https://") -> Column:
    """A web address with ``scheme`` added when it does not start with ``http``; blank gives
    NULL."""
    c = _col(c)
    return F.when(c.isNull() | (trim_ws(c) == ""), F.lit(None)).when(c.startswith("http"), c).otherwise(
        F.concat(F.lit(scheme), c))
