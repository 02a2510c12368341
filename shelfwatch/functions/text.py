"""Expressions that clean the fields of delivered lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = "\t\n\x0b\x0c\r "
# The code points with the Unicode White_Space property.
UNICODE_SPACE = ASCII_SPACE + (
    "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
KEY_DIGITS = 9

_ASCII_NON_DIGITS = "".join(chr(code) for code in range(128) if not chr(code).isdigit())
# Within each of these ranges, the UTF-8 bytes of all code points begin with the same decimal digits.
_WIDE_RANGES = ((0x80, 0x1FF), (0x200, 0x7FF), (0x800, 0xFFFF), (0x10000, 0x10FFFF))
_INTEGER = r"\A\p{IsWhite_Space}*+([+-]?[0-9]++)\p{IsWhite_Space}*+\z"


def remove_chars(text: Column, characters: str) -> Column:
    """``text`` with every one of ``characters`` removed."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def parse_integer(text: Column, integer_type: str) -> Column:
    """An optional sign and ASCII digits, perhaps padded; null for anything else or on overflow."""
    # The cast has its own idea of padding, but is exact on text that neither begins nor ends with any.
    unpadded = F.substring(text, 1, 1).between("0", "9") & F.substring(
        text, -1, 1
    ).between("0", "9")
    return (
        F.when(unpadded, text)
        .otherwise(F.regexp_extract(text, _INTEGER, 1))
        .try_cast(integer_type)
    )


def clean_title(field: Column) -> Column:
    """A title without double quotes and outer Unicode white space."""
    return F.btrim(remove_chars(field, '"'), F.lit(UNICODE_SPACE))


def clean_isbn(field: Column) -> Column:
    """An ISBN without quotes of either kind and outer ASCII white space."""
    return F.btrim(remove_chars(field, "'\""), F.lit(ASCII_SPACE))


def item_key(field: Column) -> Column:
    """The integer key of an ISBN field, or null if the field is blank.

    Each UTF-8 byte that is no digit stands for the first decimal digit of its value, and the first nine
    digits are the key: ``12X`` gives 128. The key is lossy, so different ISBNs can share one.
    """
    # Every character yields at least one digit, so later characters cannot reach the key.
    head = F.substring(clean_isbn(field), 1, KEY_DIGITS)
    spelled = F.substring(_encode_as_digits(head), 1, KEY_DIGITS)
    return F.when(head.rlike("[^0-9]"), spelled).otherwise(head).try_cast("bigint")


def format_three_decimals(value: Column) -> Column:
    """A double printed like ``%.3f``: its exact value is rounded, exact halves to even."""
    # The JVM takes the double 0.0005 for an exact half, although it lies just above one.
    corrected = F.when(F.abs(value) == 0.0005, value * 2).otherwise(value)
    return remove_chars(F.format_number(corrected, 3), ",")


def _encode_as_digits(text: Column) -> Column:
    text = F.translate(text, _ASCII_NON_DIGITS, _leading_digits(_ASCII_NON_DIGITS))
    for low, high in _WIDE_RANGES:
        text = F.regexp_replace(
            text, rf"[\x{{{low:x}}}-\x{{{high:x}}}]", _leading_digits(chr(low))
        )
    return text


def _leading_digits(characters: str) -> str:
    return "".join(str(byte)[0] for byte in characters.encode())
