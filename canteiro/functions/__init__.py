"""Column expressions used across the jobs. All run inside the JVM."""

from canteiro.functions.dates import iso_date_prefix, registration_date
from canteiro.functions.json import (
    body_kind,
    is_json_object,
    object_key_count,
    parse_body,
    text_fields,
)
from canteiro.functions.numbers import number_or_zero
from canteiro.functions.text import canonical_company_id, digits_or_null, strip_non_digits

__all__ = [
    "body_kind",
    "canonical_company_id",
    "digits_or_null",
    "is_json_object",
    "iso_date_prefix",
    "number_or_zero",
    "object_key_count",
    "parse_body",
    "registration_date",
    "strip_non_digits",
    "text_fields",
]
