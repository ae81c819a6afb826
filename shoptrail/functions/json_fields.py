"""Reading typed fields out of a parsed JSON line (a VARIANT value).

All functions return Spark Columns built from built-in expressions, so they
run inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends of a line: ASCII space, tab, line feed,
# carriage return, vertical tab, form feed, the file/group/record/unit
# separators, next line, no-break space, and the Unicode space characters.
WHITE_SPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# An object that closes and is followed by a closing bracket: the only shape
# in which text after the first object can survive the bracket-wrapped parse.
_CLOSE_THEN_BRACKET = r"\}\s*\]"
# Every text of that shape holds one of these; looking for them is much cheaper.
_CLOSE_THEN = ("}]", "} ", "}\t", "}\n", "}\r", "}\x0b", "}\x0c")


def trimmed(line: Column) -> Column:
    """The line without outer white space; most lines have none and are not searched for it."""
    return F.when(line.startswith("{") & line.endswith("}"), line).otherwise(F.btrim(line, F.lit(WHITE_SPACE)))


def is_blank(line: Column) -> Column:
    """True for an empty line or one made only of white space."""
    return trimmed(line) == F.lit("")


def wrapped_parse(line: Column) -> Column:
    """The trimmed line parsed as the only element of a JSON array (``$[0]``).

    Spark's JSON parser stops after the first value, so text following an
    object would otherwise go unnoticed.  Inside ``[...]`` anything after
    the object is a syntax error or a second element, except a ``]`` that
    closes the wrapper early; :func:`single_object` checks that case.
    """
    return F.try_parse_json(F.concat(F.lit("["), trimmed(line), F.lit("]")))


def single_object(line: Column, wrapped: Column) -> Column:
    """True when the trimmed line is exactly one JSON object with nothing after it.

    ``wrapped`` is :func:`wrapped_parse` of the line.  A line holding ``} ]``
    is also parsed inside ``{"k": ...}``, where an early ``]`` is a syntax
    error; lines without that shape never need the second parse.
    """
    text = trimmed(line)
    one_element = wrapped.isNotNull() & F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    second_parse = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}"))).isNotNull()
    may_close_early = text.contains("]") & reduce(or_, [text.contains(c) for c in _CLOSE_THEN])
    accepted = (
        text.startswith("{")
        & one_element
        & F.when(may_close_early & text.rlike(_CLOSE_THEN_BRACKET), second_parse).otherwise(F.lit(True))
    )
    return F.coalesce(accepted, F.lit(False))


def is_container(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return kind.startswith("ARRAY") | kind.startswith("OBJECT")


def _guarded(text: Column, value: Column) -> Column:
    """``text`` unless ``value`` is an array or object.

    Casting an array or object to text gives JSON starting with '[' or '{',
    so the type is only inspected for texts that start that way.
    """
    maybe_container = text.startswith("[") | text.startswith("{")
    return F.when(maybe_container, F.when(~is_container(value), text)).otherwise(text)


def guarded_text(text: Column, value) -> Column:
    """``text`` (a field already cast to text) unless the field is an array or object.

    ``value`` builds the field's VARIANT; it is evaluated only for texts
    starting with '[' or '{', the only texts an array or object can give.
    """
    maybe_container = text.startswith("[") | text.startswith("{")
    return F.when(maybe_container, F.when(~is_container(value()), text)).otherwise(text)


def scalar_text(value: Column) -> Column:
    """Text of a scalar JSON value held in a VARIANT.

    Strings are returned unchanged and numbers as their text (7 gives '7').
    JSON null, a missing value, an array and an object all give null.
    """
    return _guarded(F.try_variant_get(value, "$", "string"), value)


def field(root: Column, path: str) -> Column:
    """The VARIANT at a JSON path, or null when the path does not exist."""
    return F.try_variant_get(root, path, "variant")


def guarded_text_list(texts: Column, value: Column) -> Column:
    """Elements of an array already cast to ``array<string>``, each read with the scalar rule.

    ``value`` is the array as a VARIANT; an element's JSON type is looked up
    only when its text starts with '[' or '{'.
    """
    return F.transform(
        texts, lambda x, i: guarded_text(x, lambda: F.try_variant_get(value, "$", "array<variant>")[i])
    )
