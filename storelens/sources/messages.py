"""Decoding and validation of broker messages, entirely in Spark expressions.

A message body must be valid UTF-8 holding exactly one JSON object. Spark's
variant parser stops at the end of the first value, so the body is parsed
twice, inside brackets (`[` body `]`) and as a field (`{"v":` body `}`).
Text after the object can close one of these but not both, so the message
fails, as a strict parser would reject it.

Fields are read from the parsed object with their JSON type in view, so a
value is accepted only when it converts to its column type exactly: integers
from JSON integers or integer text, money from numbers or text with at most
two decimals, instants and dates from ISO text with a full date (no offset
means UTC). Text with spaces around a number is no number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, LongType, StringType, TimestampType

from storelens.sources.schemas import ENVELOPE_HEAD, ENVELOPE_TAIL, EVENT_BODIES

INVALID_UTF8 = "payload is not valid UTF-8"
INVALID_JSON = "payload is not a single JSON object"


def evaluate_once(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Project `cols` through a one-row generator so each is computed once per input row.

    The optimizer pushes filters below projections by substituting column
    definitions, which would re-run the JSON parse inside every later
    predicate and field lookup. A generator's output cannot be substituted,
    so the parse and the field conversions stay where they are written.
    """
    named = [F.col(c) if isinstance(c, str) else c for c in cols]
    return df.select(F.inline(F.array(F.struct(*named))))


def decode(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """Message rows with `text` (NULL unless valid UTF-8), `payload` (always text) and `obj`.

    `obj` is the body as `map<string, variant>`, NULL when the body is not
    one JSON object with nothing after it.
    """
    if topic is not None:
        messages = messages.filter(F.col("topic") == topic)
    raw = F.col("data").cast("string")
    text = F.try_validate_utf8(raw)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    single = F.try_variant_get(wrapped, "$[1]", "variant").isNull() & as_field.isNotNull()
    obj = F.when(single, F.try_variant_get(wrapped, "$[0]", "map<string,variant>"))
    return evaluate_once(messages, *messages.columns, text.alias("text"), F.make_valid_utf8(raw).alias("payload"),
                         obj.alias("obj"))


def field(name: str) -> Column:
    """The raw JSON value of field `name` in `obj` (SQL NULL when absent)."""
    return F.try_element_at(F.col("obj"), F.lit(name))


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def with_fields(decoded: DataFrame, fields: Sequence[tuple[str, DataType]],
                when: dict[str, Column] | None = None) -> DataFrame:
    """Add each field's typed value `_x_<name>` and a flag `_ok_<name>` (false when it cannot take its type).

    Runs in two projections: the raw value and its JSON type are extracted
    once per field, then converted, so no field is looked up twice. With
    `when`, a field is read only on rows where its condition holds (NULL
    elsewhere); Spark evaluates the other branch not at all, so rows skip the
    fields of other event kinds.
    """
    when = when or {}
    raw = [(F.when(when[name], field(name)) if name in when else field(name)).alias(f"_v_{name}")
           for name, _ in fields]
    step = decoded.select("*", *raw)
    step = step.select("*", *[_json_type(F.col(f"_v_{name}")).alias(f"_t_{name}") for name, _ in fields])
    typed = []
    for name, dtype in fields:
        value, ok = typed_value(F.col(f"_v_{name}"), F.col(f"_t_{name}"), dtype)
        typed += [value.alias(f"_x_{name}"), ok.alias(f"_ok_{name}")]
    keep = [c for c in step.columns if not c.startswith(("_v_", "_t_"))]
    return evaluate_once(step, *keep, *typed)


def typed_value(v: Column, ty: Column, dtype: DataType) -> tuple[Column, Column]:
    """(value, ok) for JSON value `v` of JSON type `ty` read as `dtype`."""
    empty = v.isNull() | (ty == "VOID")
    is_text = ty == "STRING"
    text = F.try_variant_get(v, "$", "string")
    is_number = ty.startswith("DECIMAL") | ty.isin(*_NUMBER_TYPES)
    exact = F.try_variant_get(v, "$", "decimal(38,18)")
    plain = is_text & (text == F.btrim(text, F.lit(" \t\n\r\x0b\f")))
    if isinstance(dtype, StringType):
        value = F.when(is_text | is_number | (ty == "BOOLEAN"), text)
    elif isinstance(dtype, LongType):
        value = (F.when(plain, text.try_cast("bigint"))
                 .when(ty.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(v, "$", "bigint"))
                 .when(is_number & (exact == F.floor(exact)), exact.try_cast("bigint")))
    elif isinstance(dtype, DecimalType):
        dec = F.when(plain, text.try_cast("decimal(38,18)")).when(is_number, exact)
        value = F.when(dec == F.round(dec, dtype.scale), dec.try_cast(dtype.simpleString()))
    elif isinstance(dtype, TimestampType):
        value = F.when(is_text & text.rlike(r"^\d{4}-\d{2}-\d{2}"), text.try_cast("timestamp"))
    elif isinstance(dtype, DateType):
        value = F.when(is_text & text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))
    else:
        raise TypeError(f"unsupported column type {dtype}")
    value = F.when(~empty, value).cast(dtype)
    return value, empty | value.isNotNull()


def field_error(fields: Sequence[tuple[str, DataType]], extra_allowed: Sequence[str] = ()) -> Column:
    """Error text over columns added by `with_fields`: unknown key or ill-typed value; NULL when clean."""
    names = [n for n, _ in fields] + list(extra_allowed)
    unknown = F.array_except(F.map_keys(F.col("obj")), F.array(*[F.lit(n) for n in names]))
    error = F.when(F.size(unknown) > 0,
                   F.concat(F.lit("unknown field(s): "), F.array_join(F.array_sort(unknown), ", ")))
    for name, _ in fields:
        error = error.when(~F.col(f"_ok_{name}"), F.lit(f"invalid value for {name}"))
    return error


def event_type_text() -> Column:
    """The event type as the router reads it: upper-cased text; JSON null is 'NONE', absent is ''."""
    v = field("event_type")
    return (F.when(v.isNull(), F.lit(""))
            .when(F.is_variant_null(v), F.lit("NONE"))
            .otherwise(F.upper(F.coalesce(F.try_variant_get(v, "$", "string"), F.to_json(v)))))


def event_id_missing() -> Column:
    """True when `event_id` is absent or falsy: null, "", 0, false, [] or {}."""
    v = field("event_id")
    ty = _json_type(v)
    text = F.try_variant_get(v, "$", "string")
    number = F.try_variant_get(v, "$", "double")
    is_number = ty.startswith("DECIMAL") | ty.isin(*_NUMBER_TYPES)
    falsy = ((ty == "VOID")
             | ((ty == "STRING") & (text == ""))
             | ((ty == "BOOLEAN") & (text == "false"))
             | (is_number & (number == 0))
             | F.to_json(v).isin("[]", "{}"))
    return v.isNull() | F.coalesce(falsy, F.lit(False))


EVENT_KINDS = list(EVENT_BODIES)
ENVELOPE_FIELDS = ENVELOPE_HEAD + ENVELOPE_TAIL


def kind_fields(kind: str) -> list[tuple[str, DataType]]:
    """Fields a message of `kind` may carry: envelope then body."""
    return ENVELOPE_HEAD + EVENT_BODIES[kind] + ENVELOPE_TAIL


def all_event_fields() -> list[tuple[str, DataType]]:
    """Every field any event kind may carry, once each (a name has one type in all kinds)."""
    seen: dict[str, DataType] = {}
    for kind in EVENT_KINDS:
        for name, dtype in kind_fields(kind):
            seen.setdefault(name, dtype)
    return list(seen.items())


def classify_events(messages: DataFrame, kinds: Sequence[str] | None = None) -> DataFrame:
    """Route every retail-events message: outcome (a kind or 'FAILED'), event_type and error_message.

    Checks run in a fixed order, the first failure wins: payload not UTF-8 or
    not one JSON object; event_id missing; event_type missing; unsupported
    event_type; unknown field or ill-typed value. Also returns the typed
    fields (`_x_<name>`), `payload` and `publish_time` for the sinks. Works
    on batch and streaming frames alike.

    With `kinds`, only messages whose event type is one of `kinds` are kept
    (their outcome is that kind or FAILED); the type test runs before any
    field is converted, so a reader of one kind pays for that kind alone.
    """
    decoded = decode(messages, "retail-events")
    decoded = decoded.select("*", event_type_text().alias("_type"), event_id_missing().alias("_no_id"))
    if kinds is not None:
        decoded = decoded.filter(F.col("_type").isin(*kinds))
        seen: dict[str, DataType] = {}
        for kind in kinds:
            for name, dtype in kind_fields(kind):
                seen.setdefault(name, dtype)
        fields = list(seen.items())
    else:
        fields = all_event_fields()
    t = F.col("_type")
    chosen = kinds if kinds is not None else EVENT_KINDS
    envelope = {n for n, _ in ENVELOPE_FIELDS}
    holders = {name: [k for k in chosen if name in {n for n, _ in kind_fields(k)}] for name, _ in fields}
    gates = {name: t.isin(*ks) for name, ks in holders.items() if name not in envelope}
    typed = with_fields(decoded, fields, gates)
    kind_error = None
    for kind in (kinds if kinds is not None else EVENT_KINDS):
        err = field_error(kind_fields(kind))
        kind_error = (F.when(t == kind, err) if kind_error is None else kind_error.when(t == kind, err))
    error = (F.when(F.col("text").isNull(), F.lit(INVALID_UTF8))
             .when(F.col("obj").isNull(), F.lit(INVALID_JSON))
             .when(F.col("_no_id"), F.lit("event_id is missing"))
             .when(t == "", F.lit("event_type is missing"))
             .when(~t.isin(*EVENT_KINDS), F.concat(F.lit("Unsupported event_type: "), t))
             .otherwise(kind_error))
    event_type = F.when(F.col("text").isNull() | F.col("obj").isNull(), F.lit("UNKNOWN")).otherwise(t)
    out = evaluate_once(typed, "message_id", "publish_time", "payload", event_type.alias("event_type"),
                        error.alias("error_message"), *[f"_x_{n}" for n, _ in fields])
    return out.select("message_id", F.when(F.col("error_message").isNull(), F.col("event_type"))
                      .otherwise(F.lit("FAILED")).alias("outcome"),
                      "event_type", "error_message", "payload", "publish_time", *[f"_x_{n}" for n, _ in fields])


def routed_events(classified: DataFrame, kind: str, ingestion_time: Column | None = None) -> DataFrame:
    """Typed bronze rows of one kind from classified messages.

    `ingestion_timestamp` is set to the processing time (or `ingestion_time`).
    """
    cols = []
    for name, _ in kind_fields(kind):
        if name == "event_type":
            cols.append(F.col("event_type"))
        elif name == "ingestion_timestamp":
            cols.append((ingestion_time if ingestion_time is not None else F.current_timestamp())
                        .alias("ingestion_timestamp"))
        else:
            cols.append(F.col(f"_x_{name}").alias(name))
    return classified.filter(F.col("outcome") == kind).select(*cols)


def dead_letters(classified: DataFrame, job_name: str = "enterprise-retail-event-router",
                 failed_time: Column | None = None) -> DataFrame:
    """One dead-letter row per failed message, with the body as text."""
    return classified.filter(F.col("outcome") == "FAILED").select(
        (failed_time if failed_time is not None else F.current_timestamp()).alias("failed_timestamp"),
        "event_type", F.col("payload").alias("raw_payload"), "error_message", F.lit(job_name).alias("job_name"))


def router_counters() -> list[Column]:
    """The router's counters as aggregate columns: received, parsed (routed or unsupported type), failed."""
    err = F.col("error_message")
    parsed = err.isNull() | err.startswith("Unsupported event_type: ")
    return [F.count(F.lit(1)).alias("events_received"), F.count_if(parsed).alias("events_parsed"),
            F.count_if(F.col("outcome") == "FAILED").alias("events_failed")]


def router_metrics(classified: DataFrame) -> DataFrame:
    """One row of counters: received, parsed (routed or unsupported type) and failed."""
    return classified.agg(*router_counters())


def checked_sales(messages: DataFrame, topic: str, fields: Sequence[tuple[str, DataType]],
                  require: Sequence[str] = ()) -> DataFrame:
    """Sales messages of `topic` with typed `fields`, payload and `error_message` (NULL when accepted).

    A message is accepted when its body is one JSON object with no unknown
    field, every value takes its type, and each `require`d field is a
    non-null string.
    """
    decoded = decode(messages, topic)
    typed = with_fields(decoded, fields)
    error = field_error(fields)
    for name in require:
        v = field(name)
        error = F.when(v.isNull() | (_json_type(v) != "STRING"), F.lit(f"{name} is required")).otherwise(error)
    error = (F.when(F.col("text").isNull(), F.lit(INVALID_UTF8))
             .when(F.col("obj").isNull(), F.lit(INVALID_JSON))
             .otherwise(error))
    return typed.select("message_id", "publish_time", F.col("payload").alias("raw_payload"),
                        *[F.col(f"_x_{n}").alias(n) for n, _ in fields], error.alias("error_message"))


def accepted_sales(messages: DataFrame, topic: str, fields: Sequence[tuple[str, DataType]],
                   require: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) rows of a sales topic; rejected rows keep the payload and a reason."""
    checked = checked_sales(messages, topic, fields, require)
    accepted = checked.filter(F.col("error_message").isNull()).select("message_id", *[n for n, _ in fields])
    rejected = checked.filter(F.col("error_message").isNotNull()).select(
        "message_id", "publish_time", "raw_payload", "error_message")
    return accepted, rejected
