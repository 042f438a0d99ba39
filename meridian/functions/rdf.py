"""RDF terms: vocabulary IRIs, typed literal text, Turtle rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
XSD = "http://www.w3.org/2001/XMLSchema#"
RDF_TYPE = RDF + "type"
XSD_DECIMAL = XSD + "decimal"
XSD_DATETIME = XSD + "dateTime"


def decimal_lexical(col: Column | str) -> Column:
    """A double in plain decimal notation for ``xsd:decimal``: no exponent,
    at least one digit after the point and no other trailing zeros
    (12.5 -> 12.5, 3 -> 3.0, 1.0E-4 -> 0.0001, 1.0E7 -> 10000000.0).

    Starts from Spark's shortest text form of the double and moves the
    decimal point by the exponent with string operations, so every digit of
    that form is kept exactly. Null, NaN and infinities give null."""
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    pattern = r"^(-?)(\d+)\.?(\d*)E(-?\d+)$"
    sign = F.regexp_extract(text, pattern, 1)
    int_part = F.regexp_extract(text, pattern, 2)
    frac_part = F.regexp_extract(text, pattern, 3)
    exp = F.regexp_extract(text, pattern, 4).cast("int")
    digits = F.concat(int_part, frac_part)
    point = F.length(int_part) + exp
    n = F.length(digits)
    shifted = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .otherwise(F.concat(digits.substr(F.lit(1), point), F.lit("."), digits.substr(point + 1, n)))
    )
    plain = F.when(text.rlike(pattern), F.concat(sign, shifted)).otherwise(text)
    # strip trailing zeros after the point, keep one digit, strip leading
    # zeros of the integer part
    trimmed = F.regexp_replace(plain, r"(\.\d*?)0+$", "$1")
    trimmed = F.regexp_replace(trimmed, r"\.$", ".0")
    trimmed = F.regexp_replace(trimmed, r"^(-?)0+(\d)", "$1$2")
    finite = c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return F.when(finite, trimmed)


def escape_literal(col: Column | str) -> Column:
    """Turtle string escaping: backslash, quote, newline, carriage return."""
    c = F.col(col) if isinstance(col, str) else col
    c = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    c = F.replace(c, F.lit('"'), F.lit('\\"'))
    c = F.replace(c, F.lit("\n"), F.lit("\\n"))
    return F.replace(c, F.lit("\r"), F.lit("\\r"))


def turtle_term(value: Column, is_literal: Column, datatype: Column) -> Column:
    """An IRI as ``<...>``; a literal as ``"..."``, with ``^^<datatype>`` when
    typed."""
    lit = F.concat(F.lit('"'), escape_literal(value), F.lit('"'))
    typed = F.concat(lit, F.lit("^^<"), datatype, F.lit(">"))
    return (
        F.when(~is_literal, F.concat(F.lit("<"), value, F.lit(">")))
        .when(datatype.isNull(), lit)
        .otherwise(typed)
    )


def turtle_line(subject: Column, predicate: Column, obj: Column, is_literal: Column, datatype: Column) -> Column:
    """One triple as a Turtle statement line."""
    return F.concat(
        F.lit("<"), subject, F.lit("> <"), predicate, F.lit("> "),
        turtle_term(obj, is_literal, datatype), F.lit(" ."),
    )


def turtle_prefixes(namespace: str) -> str:
    """Prefix declarations heading every document."""
    return (
        f"@prefix ship: <{namespace}> .\n"
        f"@prefix xsd: <{XSD}> .\n"
        f"@prefix rdfs: <{RDFS}> .\n"
    )
