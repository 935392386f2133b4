"""JSON reply handling: validity, kinds of values and typed extraction.

Bodies are parsed once into Spark's VARIANT (``try_parse_json``) to tell
invalid JSON from non-objects and to learn each value's JSON kind, and read
once with ``json_tuple`` for the values' text.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

INTEGER_TEXT_RE = r"^-?\d+$"


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let VARIANT hold objects that name a key twice, as JSON does; the last value counts
    (a session setting)."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def number_text(body: Column, key: str, text: Column) -> Column:
    """A top-level number as it is written in the body (``12.340``); ``text`` is the same
    number as Spark prints it, which tells it from a nested one with that key."""
    written = F.regexp_extract_all(body, F.lit(f'"{key}"\\s*:\\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda n: n.try_cast("double") == text.try_cast("double"))
    return F.coalesce(F.try_element_at(same, F.lit(-1)), text)


def parsed(body: Column) -> Column:
    """VARIANT of a body, null when it is not valid JSON. The parser stops after the
    first value, so the body is read as the only element of a list: text after the
    value is then an error or a second element."""
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    return F.when(F.variant_get(listed, "$[1]", "variant").isNull(),
                  F.variant_get(listed, "$[0]", "variant"))


def kind(variant: Column, key: str | None = None) -> Column:
    """JSON kind of the whole value or of one top-level key: 'OBJECT',
    'ARRAY', 'STRING', 'BOOLEAN', 'NUMBER', 'NULL' or null when absent."""
    v = variant if key is None else F.variant_get(variant, f"$.{key}", "variant")
    s = F.schema_of_variant(v)
    return (F.when(s.startswith("OBJECT"), F.lit("OBJECT"))
            .when(s.startswith("ARRAY"), F.lit("ARRAY"))
            .when(s == "STRING", F.lit("STRING"))
            .when(s == "BOOLEAN", F.lit("BOOLEAN"))
            .when(s == "VOID", F.lit("NULL"))
            .when(s.isNotNull(), F.lit("NUMBER")))


def has_keys(body: Column, keys: tuple[str, ...]) -> Column:
    """True when a JSON object holds every key (a null value counts)."""
    if not keys:
        return F.lit(True)
    return F.size(F.array_except(F.array(*[F.lit(k) for k in keys]),
                                 F.json_object_keys(body))) == 0


def python_text(text: Column, k: Column) -> Column:
    """Value text as the service's Python tooling printed it: strings as
    given, numbers as their JSON text, booleans as 'True' or 'False'."""
    return (F.when(k == "BOOLEAN", F.initcap(text))
            .when(k == "NULL", F.lit(None).cast("string"))
            .otherwise(text))


def integer_value(text: Column, k: Column, target: str = "bigint") -> Column:
    """A JSON integer (no fraction or exponent) that fits ``target``."""
    return F.when((k == "NUMBER") & text.rlike(INTEGER_TEXT_RE),
                  text.try_cast(target))


def number_value(text: Column, k: Column) -> Column:
    """Any JSON number as a double."""
    return F.when(k == "NUMBER", text.try_cast("double"))


def list_names(text: Column) -> Column:
    """The ``name`` fields of a JSON list of objects, in order."""
    names = F.from_json(text, "array<struct<name:string>>")
    return F.filter(F.transform(names, lambda e: e["name"]),
                    lambda n: n.isNotNull())
