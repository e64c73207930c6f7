"""Parse JSON in string columns. Malformed input returns null and never raises.

The fast path parses directly into string fields. It makes nested values indistinguishable from
strings, reformats decimals, and fails on arrays with non-object elements. The fallback quotes all
numbers and parses into variants. It is exact but several times slower, so it only runs on rows
where the fast path fails or is ambiguous. Numbers always keep their original text.
"""

import secrets
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from appmarts.functions.columns import ColumnOrName, as_column

_DECIMAL_NUMBER = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Matches the next number that is neither inside a string nor in key position.
_NEXT_NUMBER = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
    r"((?>-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?))(?!\s*:)"
)
# Matches fast-path output for nested values, decimals, numbers that overflow a double, and -0.
_NON_VERBATIM_PATTERN = r'\A(?:[{\["]|-?\d+\.|0\z)'

# Randomized so that input data cannot spoof the key.
_SENTINEL_KEY = f"k{secrets.token_hex(6)}"


def parse_json_strict(text: ColumnOrName, schema: str) -> Column:
    """Parse text as exactly one JSON value matching ``schema``, or return null.

    By default, ``from_json`` ignores trailing content and returns partial results on a schema
    mismatch. To detect both, the text is parsed inside a wrapper object that must remain intact.
    """
    prefix = f'{{"{_SENTINEL_KEY}":{{"":['
    suffix = f'],"{_SENTINEL_KEY}":null}}}}'
    wrapped = F.concat(F.lit(prefix), as_column(text), F.lit(suffix))
    parsed = F.from_json(
        wrapped,
        f"{_SENTINEL_KEY} map<string, array<{schema}>>, corrupt string",
        _STRICT,
    )

    def is_malformed(wrapper: Column) -> Column:
        inner = wrapper[_SENTINEL_KEY]
        is_intact = (F.map_keys(inner) == F.lit(["", _SENTINEL_KEY])) & (
            F.array_size(inner[""]) == 1
        )
        return wrapper["corrupt"].isNotNull() | ~is_intact.eqNullSafe(True)

    return F.get(_null_if(parsed, is_malformed)[_SENTINEL_KEY][""], 0)


def parse_json_array(text: ColumnOrName) -> Column:
    """Parse a JSON array into an array of variants. Return null for any other input."""
    return F.try_variant_get(parse_json_strict(text, "variant"), "$", "array<variant>")


def get_variant_scalar(variant: Column, path: str = "$") -> Column:
    """Return the string, number or boolean at ``path`` in a variant as a string, otherwise null."""
    text = F.try_variant_get(variant, path, "string")
    is_string = (
        F.schema_of_variant(F.try_variant_get(variant, path, "variant")) == "STRING"
    )
    return F.when(~_looks_nested(text) | is_string, text)


def get_json_scalar(text: ColumnOrName, key: str) -> Column:
    """Return the scalar at ``key`` in a JSON object as a string, otherwise null."""
    parsed = parse_json_strict(text, f"struct<{key}: string>")
    fast_path = _null_if(
        parsed, lambda record: record[key].rlike(_NON_VERBATIM_PATTERN)
    )
    fallback = get_variant_scalar(
        parse_json_strict(_quote_numbers(text), "variant"), f"$.{key}"
    )
    return F.coalesce(fast_path, F.struct(fallback.alias(key)))[key]


def parse_json_records(
    text: ColumnOrName, keys: Sequence[str], numeric_keys: Collection[str] = ()
) -> Column:
    """Parse a JSON array into structs holding each element's scalars at ``keys`` as strings.

    Numbers at ``numeric_keys`` may be reformatted, since the caller is expected to parse them.
    """

    def needs_fallback(record: Column) -> Column:
        conditions = [
            (
                _looks_nested(record[key])
                if key in numeric_keys
                else record[key].rlike(_NON_VERBATIM_PATTERN)
            )
            for key in keys
        ]
        return F.greatest(record.isNull(), *conditions)

    def variant_to_struct(element: Column) -> Column:
        return F.struct(
            *[get_variant_scalar(element, f"$.{key}").alias(key) for key in keys]
        )

    fields = ", ".join(f"{key}: string" for key in keys)
    fast_path = _null_if(
        parse_json_strict(text, f"array<struct<{fields}>>"),
        lambda r: F.exists(r, needs_fallback),
    )
    return F.coalesce(
        fast_path,
        F.transform(parse_json_array(_quote_numbers(text)), variant_to_struct),
    )


def parse_finite_double(text: Column) -> Column:
    """Parse a decimal string as a finite double. A plain cast would also accept 'NaN' or '2d'."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def _quote_numbers(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')


def _null_if(col: Column, predicate: Callable[[Column], Column]) -> Column:
    """Null out ``col`` where ``predicate`` is true. Unlike ``when``, this evaluates it once."""
    return F.get(F.filter(F.array(col), lambda x: ~predicate(x).eqNullSafe(True)), 0)


def _looks_nested(text: Column) -> Column:
    return F.substring(text, 1, 1).isin("{", "[")
