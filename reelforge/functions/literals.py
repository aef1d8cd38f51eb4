"""Read Python literals -- lists of dictionaries as a program printed them -- with column expressions.

A dictionary holds strings, numbers, ``None``, ``True`` and ``False``.  Strings stand in
single or double quotes and may hold backslash escapes; strings side by side are not
joined, and characters can't be given by name.  All repetitions in the
patterns are possessive, so the time to match is linear in the text and long texts
do not exhaust the stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"[ \t\r\n\f]*+"
_ESCAPE = r"\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8}|[0-7]{1,3}|[^xuUN0-7])"
_STRING = "(?:" + "|".join(f"{q}[^{q}\\\\\\r\\n]*+(?:{_ESCAPE}[^{q}\\\\\\r\\n]*+)*+{q}" for q in "'\"") + ")"
_EXPONENT = r"[eE][-+]?[0-9]++"
_NUMBER = rf"[-+]?(?:[0-9]++(?:\.[0-9]*+(?:{_EXPONENT})?+|{_EXPONENT})|\.[0-9]++(?:{_EXPONENT})?+|0++|[1-9][0-9]*+)"
_VALUE = rf"{_STRING}|None|True|False|{_NUMBER}"
_PAIR = rf"({_STRING}){_SPACE}:{_SPACE}({_VALUE})"
_ITEM = rf"{_STRING}{_SPACE}:{_SPACE}(?:{_VALUE})"
_DICTIONARY = rf"\{{{_SPACE}(?:{_ITEM}{_SPACE},{_SPACE})*+(?:{_ITEM}{_SPACE})?+\}}"
_LIST = rf"\[{_SPACE}(?:{_DICTIONARY}{_SPACE},{_SPACE})*+(?:{_DICTIONARY}{_SPACE})?+\]"
_WHOLE = rf"\A{_SPACE}(?:{_DICTIONARY}|{_LIST}){_SPACE}\z"

# What the one-letter escapes stand for.
_LETTERS = {"n": "\n", "t": "\t", "r": "\r", "a": "\a", "b": "\b", "f": "\f", "v": "\v", "\\": "\\", "'": "'", '"': '"', "\n": ""}
_UNKNOWN = "\ufffd"


def is_dictionary_list(text: Column) -> Column:
    """Whether ``text`` is a list of dictionaries or one dictionary; null for a null text."""
    return text.rlike(_WHOLE)


def _character(code: Column) -> Column:
    """The character with a Unicode number; one that no text can hold becomes U+FFFD."""
    valid = (code < 0xD800) | code.between(0xE000, 0x10FFFF)
    return F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")).otherwise(_UNKNOWN)


def _unescaped(escape: Column) -> Column:
    """What an escape stands for; as in Python, an unknown one stands for itself."""
    kind = F.substring(escape, 2, 1)
    number = lambda start, base: F.conv(F.substring(escape, start, 8), base, 10).cast("bigint")
    out = F.when(kind.isin("x", "u", "U"), _character(number(3, 16))).when(kind.between("0", "7"), _character(number(2, 8)))
    for letter, meaning in _LETTERS.items():
        out = out.when(kind == F.lit(letter), F.lit(meaning))
    return out.otherwise(escape)


def literal_text(token: Column) -> Column:
    """The text of one string, number or name as written in a literal; ``None`` is null."""
    body = F.substr(token, F.lit(2), F.length(token) - 2)
    pieces = F.zip_with(F.split(body, _ESCAPE, -1), F.regexp_extract_all(body, F.lit(f"({_ESCAPE})"), F.lit(1)),
                        lambda piece, escape: F.concat(piece, F.coalesce(_unescaped(escape), F.lit(""))))
    string = F.when(F.contains(body, F.lit("\\")), F.array_join(pieces, "")).otherwise(body)
    return F.when(token.rlike("^['\"]"), string).when(token != "None", token)


def dictionaries(text: Column) -> Column:
    """The dictionaries of a well-formed text in order, each as an array of ``key`` and ``value`` texts.

    Null for a null or malformed text.  If a key is repeated, its last value counts, so
    look it up from the end (see :func:`dictionary_value`).
    """
    def entries(dictionary: Column) -> Column:
        part = lambda i: F.transform(F.regexp_extract_all(dictionary, F.lit(_PAIR), F.lit(i)), literal_text)
        return F.arrays_zip(part(1).alias("key"), part(2).alias("value"))

    return F.when(is_dictionary_list(text), F.transform(F.regexp_extract_all(text, F.lit(f"({_DICTIONARY})"), F.lit(1)), entries))


def dictionary_value(entries: Column, *keys: str) -> Column:
    """The value of the first of ``keys`` that is present in an item of :func:`dictionaries`; null if none is."""
    def values(key: str) -> Column:
        return F.filter(entries, lambda entry: entry["key"] == key)

    out = F.when(F.size(values(keys[0])) > 0, F.element_at(values(keys[0]), -1)["value"])
    for key in keys[1:]:
        out = out.when(F.size(values(key)) > 0, F.element_at(values(key), -1)["value"])
    return out
