"""JSON value helpers over Spark's VARIANT type.

A parsed entry is a VARIANT; ``json_type`` names the type of one value
('STRING', 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE', 'BOOLEAN', 'VOID' for JSON
null, 'OBJECT<..>' or 'ARRAY<..>'), and is SQL null for an absent field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_json_string(v: Column) -> Column:
    return F.coalesce(json_type(v) == F.lit("STRING"), F.lit(False))


def as_object(v: Column) -> Column:
    """The value as map<string, variant> when it is a JSON object, else null."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def field(obj: Column, name: str) -> Column:
    """A member of an object map; null when the key is absent."""
    return F.try_element_at(obj, F.lit(name))


def _bind(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _digits_of(s: Column) -> Column:
    int_part = F.regexp_extract(s, r"^([0-9]+)", 1)
    frac_part = F.regexp_extract(s, r"^[0-9]+\.([0-9]*)", 1)
    exp10 = F.coalesce(F.regexp_extract(s, r"E(-?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    no_lead = F.regexp_replace(F.concat(int_part, frac_part), r"^0+", "")
    return F.struct(F.regexp_replace(no_lead, r"0+$", "").alias("digits"),
                    (F.length(no_lead) - F.length(frac_part) + exp10).alias("n"))


def _one_digit_less(d: Column, x: Column) -> Column:
    """``d`` rounded to one digit less if that still reads back as ``x``."""
    unit = d["n"] - F.length(d["digits"]) + 1
    rounded = F.floor((d["digits"].try_cast("long") + 5) / 10).cast("string")
    return _bind(F.struct(rounded.alias("digits"), unit.alias("unit")), lambda r: F.when(
        (F.length(d["digits"]) > 1)
        & (F.concat(r["digits"], F.lit("E"), r["unit"].cast("string")).try_cast("double") == F.abs(x)),
        F.struct(F.regexp_replace(r["digits"], r"0+$", "").alias("digits"),
                 (F.length(r["digits"]) + r["unit"]).alias("n"))).otherwise(d))


def js_number_text(x: Column) -> Column:
    """Render a double the way JavaScript's ``String(number)`` does.

    Spark prints doubles as Java does ('1000.0', '1.0E21', '2.5E-8'). Java may
    print a digit more than reading back the same double takes ('4.9E-324'),
    so one digit less is tried first. Write the value as 0.D x 10^n (D without leading or
    trailing zeros, k digits) and lay it out by JavaScript's rules: plain
    digits for -6 < n <= 21, otherwise d.ddd e+/-(n-1).
    """
    found = _bind(F.abs(x).cast("string"), _digits_of)
    text = _bind(_bind(found, lambda d: _one_digit_less(d, x)), _layout)
    text = F.when(F.abs(x) == F.lit(float("inf")), F.lit("Infinity")).otherwise(text)
    text = F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), text)
    # Most numbers are whole or short. Up to 15 digits no other text is as short.
    whole = (F.abs(x) < 1e15) & (x == F.floor(x))
    short = F.abs(x).between(1e-3, 9_999_999) & (F.length(x.cast("string")) <= 16)
    return F.when(x.isNull(), F.lit(None)).when(whole, x.cast("long").cast("string")) \
        .when(short, x.cast("string")).otherwise(text)


def _layout(d: Column) -> Column:
    digits, n = d["digits"], d["n"]
    k, e = F.length(digits), n - 1
    exp_text = F.concat(F.lit("e"), F.when(e >= 0, F.lit("+")).otherwise(F.lit("-")), F.abs(e).cast("string"))
    return (
        F.when(k == 0, F.lit("0"))
        .when((k <= n) & (n <= 21), F.concat(digits, F.repeat(F.lit("0"), n - k)))
        .when((n > 0) & (n <= 21), F.concat(F.substr(digits, F.lit(1), n), F.lit("."), F.substr(digits, n + 1)))
        .when((n > -6) & (n <= 0), F.concat(F.lit("0."), F.repeat(F.lit("0"), -n), digits))
        .when(k == 1, F.concat(digits, exp_text))
        .otherwise(F.concat(F.substr(digits, F.lit(1), F.lit(1)), F.lit("."), F.substr(digits, F.lit(2)), exp_text))
    )
