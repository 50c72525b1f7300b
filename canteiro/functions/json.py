"""JSON response bodies as variants: parse once, then read fields."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canteiro.functions.util import as_column

# Put behind a body to tell whether the parser came to its end.
END_OF_BODY = "the body ends here"


def parse_body(col: Column | str) -> Column:
    """Variant of a body text; SQL NULL when it is not one complete JSON value.

    A JSON ``null`` body gives a variant null, not SQL NULL. With
    ``spark.sql.variant.allowDuplicateKeys`` set, the last repeated key wins.
    """
    # The parser stops after the first value and ignores what follows. So the body is read as
    # the first entry of a list: it is one whole value only if the mark is the second entry.
    text = as_column(col)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f'\n,"{END_OF_BODY}"]')))
    whole = (F.try_variant_get(pair, "$[1]", "string") == END_OF_BODY) & ~text.contains(f'"{END_OF_BODY}"')
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def variant_type(v: Column) -> Column:
    """Top-level type name of a variant: OBJECT, ARRAY, STRING, BIGINT, ..."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def is_json_object(v: Column) -> Column:
    """True when the variant holds a JSON object (even ``{}``)."""
    return F.coalesce(variant_type(v) == "OBJECT", F.lit(False))


NUMERIC_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")


def body_kind(text: Column | str) -> Column:
    """vazio, invalido, objeto, lista, texto, numero, booleano or nulo."""
    t = as_column(text)
    v = parse_body(t)
    kind = variant_type(v)
    return (
        F.when(t.isNull() | (F.regexp_replace(t, r"\s", "") == ""), F.lit("vazio"))
        .when(v.isNull(), F.lit("invalido"))
        .when(kind == "OBJECT", F.lit("objeto"))
        .when(kind == "ARRAY", F.lit("lista"))
        .when(kind == "STRING", F.lit("texto"))
        .when(kind.isin(*NUMERIC_VARIANT_TYPES), F.lit("numero"))
        .when(kind == "BOOLEAN", F.lit("booleano"))
        .when(kind == "VOID", F.lit("nulo"))
    )


def object_key_count(v: Column) -> Column:
    """Number of distinct top-level keys of an object variant, else NULL."""
    return F.when(
        is_json_object(v),
        F.size(F.map_keys(v.try_cast("map<string,variant>"))),
    )


def text_fields(body: Column | str, names: Iterable[str]) -> Column:
    """A struct of the named fields of an object body: strings as they are, other values as JSON.

    They are read from the text, as a variant keeps neither ``12.0`` nor the order of keys.
    The last occurrence of a repeated key counts; missing fields and JSON nulls give NULL.
    """
    return F.from_json(as_column(body), T.StructType([T.StructField(n, T.StringType()) for n in names]))


def object_elements(body: Column | str, v: Column, name: str) -> Column:
    """The JSON texts of the objects in an array field of a body, whose variant is ``v``."""
    texts = F.from_json(as_column(body), T.StructType([T.StructField(name, T.ArrayType(T.StringType()))]))[name]
    elements = F.try_variant_get(v, f"$.{name}", "array<variant>")
    return F.array_compact(F.zip_with(elements, texts, lambda e, text: F.when(is_json_object(e), text)))


def number_field_or_zero(v: Column, name: str) -> Column:
    """A field read as a number: a JSON number, or text that is a whole
    decimal literal; anything else (booleans included) gives 0.0."""
    from canteiro.functions.numbers import number_or_zero

    field = F.try_variant_get(v, f"$.{name}", "variant")
    kind = variant_type(field)
    value = F.when(
        kind.isin(*NUMERIC_VARIANT_TYPES), F.try_variant_get(field, "$", "double")
    ).when(kind == "STRING", number_or_zero(F.try_variant_get(field, "$", "string")))
    return F.coalesce(value, F.lit(0.0))
