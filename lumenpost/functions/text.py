"""Column expressions that decode landed CSV text to typed values and back.

Landed files hold every value as text:

* counts and ids are optional ``-`` and digits; anything else is not a number;
* booleans are ``True`` / ``False``;
* ``NA`` marks "not applicable" in ``audio_inclusion``, ``view_count`` and
  ``hashtag`` only (a user whose name is ``NA`` keeps it);
* lists are Python list literals of strings such as ``['a', "b's"]``;
* capture times are ``yyyy-MM-dd HH:mm:ss`` with an optional 1-6 digit fraction.

Everything here is a built-in Spark expression, so decoding runs inside the
JVM on every executor; there is no Python in the per-row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lumenpost.schemas import NOT_APPLICABLE_COLUMNS

NA = "NA"

# Java regular expressions.  \z anchors at the very end (``$`` would also
# accept a trailing newline).
INTEGER_TEXT = r"^-?[0-9]+\z"
AUDIT_TS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
AUDIT_TS_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
AUDIT_TS_OUT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# One quoted string of a Python literal, single or double quoted, on one line
# and with complete escapes.  Characters by name (\N{...}) count as damaged, as
# no list is written with them.  Written as an unrolled loop so long strings do
# not recurse inside the regex engine.
ESCAPE = r"\\(?:[^xuUN]|x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U00(?:0[0-9a-fA-F]|10)[0-9a-fA-F]{4})"
_SQ = rf"'[^'\\\r\n]*(?:{ESCAPE}[^'\\\r\n]*)*'"
_DQ = rf'"[^"\\\r\n]*(?:{ESCAPE}[^"\\\r\n]*)*"'
LIST_ELEMENT = f"{_SQ}|{_DQ}"

# Escape sequences of a Python string literal, and runs of plain text.
_ESCAPE_TOKEN = (
    r"\\x[0-9a-fA-F]{2}|\\u[0-9a-fA-F]{4}|\\U[0-9a-fA-F]{8}|\\[0-7]{1,3}"
    r"|\\[\s\S]|[^\\]+|\\"
)

# Single-character escapes of a Python string literal and the character each stands for.
_SIMPLE_ESCAPES = {
    "\\\\": "\\", "\\'": "'", '\\"': '"', "\\n": "\n", "\\r": "\r", "\\t": "\t",
    "\\a": "\x07", "\\b": "\x08", "\\f": "\x0c", "\\v": "\x0b", "\\\n": "",
}

# Characters Python's repr() escapes: categories Cc, Cf, Cs, Co, Zl, Zp and Zs
# other than the ASCII space.  Unassigned code points are left as they are.
NON_PRINTABLE = r"[\p{Cc}\p{Cf}\p{Cs}\p{Co}\p{Zl}\p{Zp}\p{Zs}&&[^ ]]"

# A run of characters repr() leaves as they are (the complement of the above).
_PRINTABLE_RUN = r"[ [^\p{Cc}\p{Cf}\p{Cs}\p{Co}\p{Zl}\p{Zp}\p{Zs}]]+"

_PLACEHOLDER = "\u0001"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_bigint(col: Column | str) -> Column:
    """Optional '-' and digits to bigint; any other text (or overflow) is null."""
    c = _c(col)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def parse_bool(col: Column | str) -> Column:
    """``True`` / ``False`` to boolean; any other text is null."""
    c = _c(col)
    return F.when(c == F.lit("True"), F.lit(True)).when(c == F.lit("False"), F.lit(False))


def parse_audit_ts(col: Column | str) -> Column:
    """Capture-time text to a UTC timestamp; damaged fragments give null.

    The shape is checked before parsing, so a time-of-day fragment such as
    ``29:55.6`` or ``11:07`` can never be read as a time on today's date.
    """
    c = _c(col)
    return F.when(c.rlike(AUDIT_TS_TEXT), F.try_to_timestamp(c, F.lit(AUDIT_TS_FORMAT)))


def is_bad_audit_ts(col: Column | str) -> Column:
    """True when capture-time text is absent or cannot be read as a full timestamp."""
    return parse_audit_ts(col).isNull()


def not_applicable_to_null(col: Column | str) -> Column:
    c = _c(col)
    return F.when(c != F.lit(NA), c)


def unescape_python_string(inner: Column) -> Column:
    """The value of a Python string literal body (the text between its quotes)."""
    def token_value(t: Column) -> Column:
        expr = F.when(~t.startswith("\\"), t)
        expr = expr.when(
            t.rlike(r"^\\[xuU]"),
            F.decode(F.unhex(F.lpad(F.substring(t, 3, 8), 8, "0")), "utf-32"),
        )
        expr = expr.when(
            t.rlike(r"^\\[0-7]"),
            F.decode(F.unhex(F.lpad(F.conv(F.substring(t, 2, 3), 8, 16), 8, "0")), "utf-32"),
        )
        for escape, value in _SIMPLE_ESCAPES.items():
            expr = expr.when(t == F.lit(escape), F.lit(value))
        return expr.otherwise(t)

    tokens = F.regexp_extract_all(inner, F.lit(_ESCAPE_TOKEN), 0)
    return F.when(~inner.contains("\\"), inner).otherwise(
        F.array_join(F.transform(tokens, token_value), "")
    )


def is_list_literal(col: Column | str) -> Column:
    """True when text is a Python list literal whose elements are all strings."""
    c = _c(col)
    shape = F.regexp_replace(F.regexp_replace(c, LIST_ELEMENT, _PLACEHOLDER), r"\s+", "")
    # Removing each "element," pair leaves [] or [element] for a well-formed list.
    rest = F.replace(shape, F.lit(_PLACEHOLDER + ","), F.lit(""))
    return rest.isin("[]", "[" + _PLACEHOLDER + "]")


def parse_list_text(col: Column | str) -> Column:
    """A Python list literal of strings to ``array<string>``; other text is null.

    ``[]`` gives an empty array and ``['']`` an array holding one empty string.
    Escapes (``\\'``, ``\\\\``, ``\\n``, ``\\xa0``, ``\\u200b``, ``\\U000e0067``,
    octal) decode to the characters they stand for.
    """
    c = _c(col)
    elements = F.regexp_extract_all(c, F.lit(f"({LIST_ELEMENT})"), 1)
    values = F.transform(elements, lambda e: unescape_python_string(F.substring(e, F.lit(2), F.length(e) - 2)))
    return F.when(is_list_literal(c), values)


def python_string_literal(s: Column) -> Column:
    """Python's ``repr()`` of a string, as an expression.

    Double quotes are used only when the text holds a single quote and no
    double quote; backslashes, the chosen quote, ``\\n``, ``\\r``, ``\\t`` and
    other non-printable characters are escaped as ``repr`` does.
    """
    use_double = s.contains("'") & ~s.contains('"')
    body = F.regexp_replace(s, r"\\", r"\\\\")
    body = F.when(use_double, body).otherwise(F.regexp_replace(body, "'", r"\\'"))
    body = F.regexp_replace(F.regexp_replace(F.regexp_replace(body, "\n", r"\\n"), "\r", r"\\r"), "\t", r"\\t")

    def escape_char(t: Column) -> Column:
        h = F.hex(F.encode(t, "utf-32"))
        cp = F.conv(h, 16, 10).cast("bigint")
        return (
            F.when(~t.rlike(f"^{NON_PRINTABLE}\\z"), t)
            .when(cp < 0x100, F.concat(F.lit("\\x"), F.lower(F.substring(h, 7, 2))))
            .when(cp < 0x10000, F.concat(F.lit("\\u"), F.lower(F.substring(h, 5, 4))))
            .otherwise(F.concat(F.lit("\\U"), F.lower(h)))
        )

    pieces = F.regexp_extract_all(body, F.lit(f"{NON_PRINTABLE}|{_PRINTABLE_RUN}"), 0)
    escaped = F.when(~body.rlike(NON_PRINTABLE), body).otherwise(F.array_join(F.transform(pieces, escape_char), ""))
    quote = F.when(use_double, F.lit('"')).otherwise(F.lit("'"))
    plain = ~s.rlike(f"['\"\\\\]|{NON_PRINTABLE}")
    return F.when(plain, F.concat(F.lit("'"), s, F.lit("'"))).otherwise(F.concat(quote, escaped, quote))


def encode_list_text(col: Column | str) -> Column:
    """``array<string>`` to Python list literal text such as ``['a', 'b']``; null stays null."""
    c = _c(col)
    return F.when(
        c.isNotNull(),
        F.concat(F.lit("["), F.array_join(F.transform(c, python_string_literal), ", "), F.lit("]")),
    )


def encode_bool(col: Column | str) -> Column:
    c = _c(col)
    return F.when(c, F.lit("True")).when(~c, F.lit("False"))


def encode_audit_ts(col: Column | str) -> Column:
    return F.date_format(_c(col), AUDIT_TS_OUT_FORMAT)


def decode_column(name: str, dst_type: str, col: Column | str | None = None) -> Column:
    """Decode one landed text column to its declared type.

    ``NA`` is null only in the not-applicable columns; ``timestamp`` is a
    capture time, ``array<string>`` a list literal.
    """
    c = _c(col if col is not None else name)
    if name in NOT_APPLICABLE_COLUMNS:
        c = not_applicable_to_null(c)
    t = dst_type.strip().lower()
    if t in ("bigint", "long"):
        out = parse_bigint(c)
    elif t in ("int", "integer"):
        out = parse_bigint(c).try_cast("int")
    elif t == "boolean":
        out = parse_bool(c)
    elif t == "timestamp":
        out = parse_audit_ts(c)
    elif t == "array<string>":
        out = parse_list_text(c)
    elif t == "string":
        out = c
    else:
        out = c.try_cast(t)
    return out.alias(name)


def decode_fails(name: str, dst_type: str, col: Column | str | None = None) -> Column:
    """True when non-null landed text does not decode (``NA`` allowed where it is legal)."""
    c = _c(col if col is not None else name)
    allowed_na = (c == F.lit(NA)) if name in NOT_APPLICABLE_COLUMNS else F.lit(False)
    decoded = decode_column(name, dst_type, c)
    return c.isNotNull() & ~allowed_na & decoded.isNull()
