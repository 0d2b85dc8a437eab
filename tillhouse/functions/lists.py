r"""Lists of strings in the form that catalog files hold them: ``['Web Shop', "Members' Club"]``.

This is Python's notation. JSON readers come close but know neither ``\xa0`` nor ``\U0001f45f``, and
accept numbers as strings, so the notation is matched directly.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    contains,
    conv,
    forall,
    get,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring,
    transform,
    translate,
    try_reflect,
    unhex,
    when,
)

from tillhouse.functions import ColumnOrName
from tillhouse.functions.text import full_match

_HEX = r"\p{XDigit}"
_NO_SURROGATE = r"(?![dD][89a-fA-F])"
_CODE_POINT = (
    rf"x{_HEX}{{2}}|(?:(?:u|U0000){_NO_SURROGATE}|U000[1-9a-fA-F]|U0010){_HEX}{{4}}"
)
_NAMED_ESCAPE = r"\\N\{[A-Za-z0-9 -]++\}"
_ESCAPE = rf"(?:{_NAMED_ESCAPE}|\\(?:{_CODE_POINT}|[0-7]{{1,3}}|[^xuUN]))"


def _quoted_string_pattern(escape_pattern: str) -> str:
    """Build a regex for a single- or double-quoted string. Only triple-quoted strings allow unescaped newlines."""
    triple_quoted = (
        rf"{q}{{3}}(?:[^{q}\\]++|{q}(?!{q}{q})|{escape_pattern})*+{q}{{3}}"
        for q in "'\""
    )
    single_line = (
        rf"{q}(?!{q}{q})(?:[^{q}\\\r\n]++|{escape_pattern})*+{q}" for q in "'\""
    )
    return f"(?:{'|'.join([*triple_quoted, *single_line])})"


_STRING = f"(?:[uU]?{_quoted_string_pattern(_ESCAPE)}|[rR]{_quoted_string_pattern(r'\\(?s:.)')})"
# Adjacent string literals without a comma are concatenated into one element.
_ELEMENT = rf"(?:{_STRING}\s*+)++"
_LIST = rf"\s*+\[\s*+(?:{_ELEMENT}(?:,\s*+|(?=\])))*+\]\s*+"

# Characters to escape on write. The backslash must come first, since the other replacements add backslashes.
_ESCAPE_SEQUENCES = {"\\": r"\\", "\n": r"\n", "\r": r"\r", "\t": r"\t", "\0": r"\x00"}


def _decode_code_point(hex_digits: Column) -> Column:
    byte_order_mark = lit("0000FEFF")
    return F.decode(unhex(concat(byte_order_mark, lpad(hex_digits, 8, "0"))), "UTF-32")


def _decode_token(piece: Column) -> Column:
    """Decode one escape sequence. Plain text and unknown escapes are unchanged; an unknown character name gives null."""
    escape_char = substring(piece, 2, 1)
    unicode_name = substring(piece, 4, length(piece) - 4)
    code_point = try_reflect(
        lit("java.lang.Character"), lit("codePointOf"), unicode_name
    )
    return (
        when(piece.rlike(r"^\\[xuU]"), _decode_code_point(substring(piece, 3, 8)))
        .when(piece.startswith("\\N"), _decode_code_point(conv(code_point, 10, 16)))
        .when(
            piece.rlike(r"^\\[0-7]"),
            _decode_code_point(conv(substring(piece, 2, 3), 8, 16)),
        )
        .when(
            piece.rlike(r"""^\\[\\'"abfnrtv]"""),
            translate(escape_char, "abfnrtv", "\a\b\f\n\r\t\v"),
        )
        .when(piece == "\\\n", "")
        .otherwise(piece)
    )


def _all_or_null(strings: Column) -> Column:
    """Return the array unchanged, or null if any element is null."""
    return get(
        F.filter(array(strings), lambda arr: forall(arr, lambda x: x.isNotNull())), 0
    )


def _decode_matches(
    text: ColumnOrName, pattern: str, decode: Callable[[Column], Column]
) -> Column:
    return _all_or_null(transform(regexp_extract_all(text, lit(pattern), 0), decode))


def _unquote(literal: Column) -> Column:
    body = regexp_extract(literal, r"""(?s)\A\w?('{3}|"{3}|'|")(.*)\1\z""", 2)
    has_escapes = literal.contains("\\") & ~literal.rlike("^[rR]")
    return when(
        has_escapes,
        array_join(_decode_matches(body, rf"{_ESCAPE}|[^\\]+", _decode_token), ""),
    ).otherwise(body)


@cache
def parse_list_literal(col_name: str) -> Column:
    """Parse a list literal column into an array of unescaped strings. Return null for invalid input."""
    elements = _decode_matches(
        col_name,
        _ELEMENT,
        lambda element: array_join(_decode_matches(element, _STRING, _unquote), ""),
    )
    return when(full_match(col_name, _LIST), elements)


def is_list_literal(col_name: str) -> Column:
    """Check whether the column holds a possibly empty list of only quoted strings. Return null for null input."""
    has_named_escape = contains(col_name, lit("\\N"))
    return when(has_named_escape, parse_list_literal(col_name).isNotNull()).otherwise(
        full_match(col_name, _LIST)
    )


def _quote(item: Column) -> Column:
    escaped = item
    for character, escape in _ESCAPE_SEQUENCES.items():
        escaped = replace(escaped, lit(character), lit(escape))
    single_quote = lit("'")
    double_quote = lit('"')
    return (
        when(item.isNull(), "None")
        .when(
            item.contains("'") & ~item.contains('"'),
            concat(double_quote, escaped, double_quote),
        )
        .otherwise(
            concat(
                single_quote, replace(escaped, single_quote, lit(r"\'")), single_quote
            )
        )
    )


def format_list_literal(items: ColumnOrName) -> Column:
    """Format an array of strings as a list literal: the inverse of :func:`parse_list_literal`."""
    return concat(lit("["), array_join(transform(items, _quote), ", "), lit("]"))
