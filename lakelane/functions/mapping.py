"""Typing JSON movie elements by the index's field mapping, on Variant columns.

The landed bodies are parsed once into Spark's ``VARIANT`` type; each field is
then inspected with ``schema_of_variant`` and converted with
``try_variant_get`` and casts, all JVM-side. The mapping:

- text and keyword fields (``title``, ``director``, ``description``): absent or
  null gives NULL; a string is kept exactly; a number or boolean becomes its
  JSON text; an object or list rejects the element.
- ``year`` (integer) and ``rating`` (float): absent or null gives NULL; a
  number, or a string holding a decimal number (sign, fraction and exponent
  allowed, surrounding blanks ignored), is converted; ``year`` truncates toward
  zero and must fit a 32-bit int, ``rating`` must be a finite float. Booleans,
  other strings, objects and lists reject the element.
- ``genre`` (keyword, many values): a scalar becomes a one-element list; a list
  of scalars keeps its order, repeats and case, with nulls dropped; a list
  holding an object or list, or an object, rejects the element.
- Anything that is not a JSON object is rejected. Unknown fields are ignored
  here and survive in ``_source``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT_FIELDS = ("title", "director", "description")
MAPPED_FIELDS = ("title", "year", "genre", "director", "rating", "description")

# Field name -> Spark type of the typed document table.
FIELD_TYPES = {
    "title": "string",
    "year": "int",
    "genre": "array<string>",
    "director": "string",
    "rating": "float",
    "description": "string",
}

# A decimal number written as text: sign, digits with an optional fraction, optional exponent.
NUMERIC_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Exact decimal used to truncate years without binary rounding.
YEAR_DECIMAL = "decimal(38,18)"


def kind(v: Column) -> Column:
    """JSON kind of a variant value: null, string, number, boolean, object or array.

    NULL when the value is absent (SQL NULL).
    """
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(s == "VOID", F.lit("null"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def field(element: Column, name: str) -> Column:
    """The variant value of a top-level field, NULL when absent or not an object."""
    return F.try_variant_get(element, f"$.{name}", "variant")


def double_text(java: Column) -> Column:
    """JSON text of a double from its Java rendering (``1.0E39`` becomes ``1e+39``).

    Shortest digits, in plain notation for decimal exponents from -4 to 15
    and in scientific notation (signed, at least two exponent digits)
    outside them, as JSON writers commonly emit them.
    """
    pattern = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(java, pattern, 1)
    digits = F.concat(F.regexp_extract(java, pattern, 2), F.regexp_replace(F.regexp_extract(java, pattern, 3), "0+$", ""))
    exp = F.regexp_extract(java, pattern, 4).try_cast("int")
    first = F.substring(digits, 1, 1)
    mantissa = F.when(F.length(digits) > 1, F.concat(first, F.lit("."), F.substring(digits, 2, 400))).otherwise(first)
    scientific = F.concat(
        sign,
        mantissa,
        F.lit("e"),
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exp) < 10, F.lit("0")).otherwise(F.lit("")),
        F.abs(exp).cast("string"),
    )
    padded = F.rpad(digits, F.greatest(F.length(digits), exp + 1), "0")
    whole = F.substring(padded, 1, exp + 1)
    fraction = F.substring(padded, exp + 2, 400)
    plain_large = F.concat(sign, whole, F.lit("."), F.when(fraction == "", F.lit("0")).otherwise(fraction))
    plain_small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    return (
        F.when(exp.isNull(), java)
        .when((exp >= 16) | (exp < -4), scientific)
        .when(exp >= 0, plain_large)
        .otherwise(plain_small)
    )


# Variant types of numbers written with a fraction or exponent (a decimal of
# scale 0 too wide for a long is a very large integer instead).
_FRACTIONAL_NUMBER = r"^(DOUBLE|FLOAT|DECIMAL\([0-9]+,[1-9][0-9]*\)|DECIMAL\(([1-9]|1[0-8]),0\))$"


def scalar_text(v: Column, k: Column | None = None) -> Column:
    """A scalar as text: strings as they are, numbers and booleans as JSON text.

    Integers keep their digits; numbers written with a fraction or exponent
    are rendered as the shortest float text (``7.0``, ``2.5``, ``1e-05``).
    """
    k = kind(v) if k is None else k
    fractional = F.schema_of_variant(v).rlike(_FRACTIONAL_NUMBER)
    as_float = double_text(F.try_variant_get(v, "$", "double").cast("string"))
    return (
        F.when(k == "string", F.try_variant_get(v, "$", "string"))
        .when((k == "number") & fractional, as_float)
        .when(k.isin("number", "boolean"), F.to_json(v))
    )


def _trimmed_text(v: Column) -> Column:
    return F.regexp_replace(F.try_variant_get(v, "$", "string"), r"^\s+|\s+$", "")


def _text_field(v: Column, k: Column) -> tuple[Column, Column]:
    value = scalar_text(v, k)
    error = F.when(k.isin("object", "array"), F.lit("not a scalar"))
    return value, error


def _numeric(k: Column, text: Column) -> Column:
    return (k == "number") | ((k == "string") & F.coalesce(text.rlike(NUMERIC_TEXT), F.lit(False)))


def _year_field(v: Column, k: Column) -> tuple[Column, Column]:
    text = _trimmed_text(v)
    # Digits that the decimal cannot hold are cut off: rounding could reach the next year.
    held = F.regexp_replace(text, r"^([^.eE]*[.][0-9]{18})[0-9]+$", "$1")
    exact = (
        F.when(k == "number", F.try_variant_get(v, "$", YEAR_DECIMAL))
        .when((k == "string") & text.rlike(NUMERIC_TEXT), held.try_cast(YEAR_DECIMAL))
    )
    # A decimal with this many digits is rounded by a cast to int, so the fraction goes first.
    value = F.when(exact < 0, F.ceil(exact)).otherwise(F.floor(exact)).try_cast("int")
    numeric = _numeric(k, text)
    error = (
        F.when(k.isin("object", "array", "boolean"), F.lit("not a number"))
        .when((k == "string") & ~numeric, F.lit("not a number"))
        .when(numeric & value.isNull(), F.lit("out of 32-bit integer range"))
    )
    return value, error


def _rating_field(v: Column, k: Column) -> tuple[Column, Column]:
    text = _trimmed_text(v)
    as_double = (
        F.when(k == "number", F.try_variant_get(v, "$", "double"))
        .when((k == "string") & text.rlike(NUMERIC_TEXT), text.try_cast("double"))
    )
    value = as_double.cast("float")
    numeric = _numeric(k, text)
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")).cast("float"))
    error = (
        F.when(k.isin("object", "array", "boolean"), F.lit("not a number"))
        .when((k == "string") & ~numeric, F.lit("not a number"))
        .when(numeric & ~F.coalesce(finite, F.lit(False)), F.lit("not a finite float"))
    )
    return value, error


def _genre_field(v: Column, k: Column) -> tuple[Column, Column]:
    items = F.try_variant_get(v, "$", "array<variant>")
    nested = F.exists(items, lambda x: kind(x).isin("object", "array"))
    as_list = F.transform(F.filter(items, lambda x: kind(x) != "null"), lambda x: scalar_text(x))
    value = (
        F.when(k.isin("string", "number", "boolean"), F.array(scalar_text(v, k)))
        .when((k == "array") & ~nested, as_list)
    )
    error = (
        F.when(k == "object", F.lit("not a scalar or list"))
        .when((k == "array") & nested, F.lit("list holds an object or list"))
    )
    return value, error


_CONVERTERS = {
    "title": _text_field,
    "director": _text_field,
    "description": _text_field,
    "year": _year_field,
    "rating": _rating_field,
    "genre": _genre_field,
}


def map_fields(df: DataFrame, element: str = "element") -> DataFrame:
    """Add the typed fields and ``error`` (NULL when the element maps).

    Typed fields are NULL for rejected elements. The work is staged over
    several projections (field values, then their kinds, then conversions)
    so that each field is extracted and inspected once per element.
    """
    e = F.col(element)
    staged = df.withColumns({f"_v_{n}": field(e, n) for n in MAPPED_FIELDS} | {"_k_element": kind(e)})
    staged = staged.withColumns({f"_k_{n}": kind(F.col(f"_v_{n}")) for n in MAPPED_FIELDS})
    converted = {}
    for n in MAPPED_FIELDS:
        value, error = _CONVERTERS[n](F.col(f"_v_{n}"), F.col(f"_k_{n}"))
        converted[f"_t_{n}"] = value.cast(FIELD_TYPES[n])
        converted[f"_e_{n}"] = F.when(error.isNotNull(), F.concat(F.lit(f"{n}: "), error))
    staged = staged.withColumns(converted)
    field_errors = F.concat_ws("; ", *[F.col(f"_e_{n}") for n in MAPPED_FIELDS])
    staged = staged.withColumn(
        "error",
        F.when(~F.coalesce(F.col("_k_element") == "object", F.lit(False)), F.lit("element is not a JSON object"))
        .when(field_errors != "", field_errors),
    )
    final = {n: F.when(F.col("error").isNull(), F.col(f"_t_{n}")) for n in MAPPED_FIELDS}
    helpers = [c for c in staged.columns if c.startswith(("_v_", "_k_", "_t_", "_e_"))]
    return staged.withColumns(final).drop(*helpers)


def reject_label(element: Column) -> Column:
    """The element's title when it is a JSON string, else ``Unknown``."""
    title = field(element, "title")
    return F.coalesce(F.when(kind(title) == "string", F.try_variant_get(title, "$", "string")), F.lit("Unknown"))
