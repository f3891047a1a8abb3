"""Typing enriched JSON messages by the serving schema.

Each message is parsed once into a VARIANT (inside the JVM). A message
counts only when it is one JSON object: it parses as a whole, and its first
non-blank character is ``{``. Of a repeated key, the last value counts. The
parser stops behind the first value and ignores what follows, so the message
is parsed as the first element of an array whose second one, the message's
own hash, must come next. Fields are typed strictly by their JSON kind: the
window bounds and the click count only when written as JSON integers, the
user and device only when JSON strings, the two metrics when any JSON number. Anything else (absent, null, a number written as a string, a
fraction where an integer is due) becomes null, and extra keys are ignored.
Strings are kept exactly as sent.

Evaluation is staged through single-row ``inline`` generators: a generator's
output is computed once per row and filters on it are not pushed beneath
it, so the parse and each field lookup run once per message instead of
once per use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Serving fields by the JSON kind they are taken from, in serving order.
FIELD_KINDS = (
    ("window_start", "integer"),
    ("window_end", "integer"),
    ("user_id", "string"),
    ("device_type", "string"),
    ("click_count", "integer"),
    ("total_spend", "number"),
    ("avg_latency_ms", "number"),
)
FIELDS = tuple(n for n, _ in FIELD_KINDS)

OBJECT_FLAG = "is_object"

def _parsed(messages: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, the parsed array ``_v`` and whether the message is JSON (``_json``) and an object (``_brace``)."""
    mark = F.md5("msg_value")
    parsed = _once(
        messages,
        keep,
        mark.alias("_mark"),
        F.try_parse_json(F.concat(F.lit("["), F.col("msg_value"), F.lit(',"'), mark, F.lit('"]'))).alias("_v"),
        F.regexp_like(F.col("msg_value"), F.lit(r"^\s*\{")).alias("_brace"),
    )
    whole = (F.try_variant_get("_v", "$[1]", "string") == F.col("_mark")) & F.variant_get("_v", "$[2]", "variant").isNull()
    return parsed.select(*keep, "_v", "_brace", F.coalesce(whole, F.lit(False)).alias("_json"))


def _once(df: DataFrame, keep: list[str], *cols: Column) -> DataFrame:
    """Project ``cols`` next to ``keep``, computed exactly once per row."""
    return df.select(*keep, F.inline(F.array(F.struct(*cols))))


def _typed(name: str, kind: str) -> Column:
    sub = F.col(name)
    schema = F.schema_of_variant(sub)
    if kind == "integer":
        value = F.when(schema == "BIGINT", F.variant_get(sub, "$", "bigint"))
    elif kind == "string":
        value = F.when(schema == "STRING", F.variant_get(sub, "$", "string"))
    else:
        numeric = schema.isin("BIGINT", "DOUBLE", "FLOAT") | schema.startswith("DECIMAL")
        value = F.when(numeric, F.try_variant_get(sub, "$", "double"))
    return value.alias(name)


def typed_messages(messages: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns, the seven serving fields and ``is_object`` per message.

    Fields are null for messages that are not JSON objects.
    """
    flagged = _parsed(messages, keep).select(*keep, "_v", (F.col("_json") & F.col("_brace")).alias(OBJECT_FLAG))
    subs = _once(
        flagged,
        keep + [OBJECT_FLAG],
        *[F.when(F.col(OBJECT_FLAG), F.variant_get("_v", f"$[0].{n}", "variant")).alias(n) for n in FIELDS],
    )
    return subs.select(*keep, *[_typed(n, k) for n, k in FIELD_KINDS], OBJECT_FLAG)


def object_flag(messages: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns and ``is_object`` only (one parse per message)."""
    return _parsed(messages, keep).select(
        *keep, F.col("_json").alias("is_json"), (F.col("_json") & F.col("_brace")).alias(OBJECT_FLAG)
    )
