"""Service bodies: parse, validate and flatten into the 23 raw data columns.

A body is parsed once into a VARIANT with ``try_parse_json``; every leaf is
then read as text, so ``27`` and ``"27"`` both give 27.0, while the variant
still tells a list from a bare string and JSON ``null`` from a missing key.
Everything stays in built-in expressions (no Python per row), and nothing
shuffles: validation and flattening are per-row projections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import parsing as P
from skyledger.schemas import (BOUNDED_TEXT_COLUMNS, DATA_FIELDS, KNOWN_PAYLOAD_KEYS,
                               MAX_TEXT_LENGTH, Field)

_V = "_body"
_FRAMED = "_framed"


def _framed(text: Column) -> Column:
    """The text parsed as the first item of a list whose second is the text's own hash."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def _whole_object(text: Column, framed: Column) -> Column:
    """The text as a variant if it is one JSON object, with white space around it at most.

    The parser ignores what follows a complete value. Only if it has read the whole
    text, and found a single value in it, is the hash in its place in ``framed``.
    """
    alone = F.try_variant_get(framed, "$[1]", "bigint") == F.xxhash64(text)
    return F.when(text.rlike(r"^[ \t\r\n]*\{") & alone, F.try_variant_get(framed, "$[0]", "variant"))


def parse_payloads(df: DataFrame, col: str = "payload") -> DataFrame:
    """Adds the parsed body as a variant column ``_body`` (NULL when not one JSON object).

    The framed text is a column of its own, else it would be parsed for the test and again for the body.
    """
    framed = df.withColumn(_FRAMED, _framed(F.col(col)))
    return framed.withColumn(_V, _whole_object(F.col(col), F.col(_FRAMED))).drop(_FRAMED)


def is_complete_object(col: str = "payload") -> Column:
    """True when the text is one complete JSON object."""
    return _whole_object(F.col(col), _framed(F.col(col))).isNotNull()


def _leaf(f: Field) -> str:
    return f"_t_{f.raw}"


def _value(f: Field) -> str:
    return f"_v_{f.raw}"


_DESC_VARIANT = "_desc_variant"
_DESC_ITEMS = "_desc_items"

_LEAF_FIELDS = [f for f in DATA_FIELDS if f.kind != "description"]
_VALUE_FIELDS = [f for f in _LEAF_FIELDS if f.kind != "text"]


def with_leaves(parsed: DataFrame) -> DataFrame:
    """Extracts every leaf of the body once: its text and the number or time it
    stands for, and for the description list the raw variant and the list of strings.
    """
    desc = next(f for f in DATA_FIELDS if f.kind == "description")
    leaves = [F.try_variant_get(F.col(_V), f.path, "string").alias(_leaf(f)) for f in _LEAF_FIELDS]
    leaves.append(F.try_variant_get(F.col(_V), desc.path, "variant").alias(_DESC_VARIANT))
    values = [(P.parse_local_time if f.kind == "time" else P.to_number)(F.col(_leaf(f))).alias(_value(f))
              for f in _VALUE_FIELDS]
    values.append(F.try_variant_get(F.col(_DESC_VARIANT), "$", "array<string>").alias(_DESC_ITEMS))
    return parsed.select("*", *leaves).select("*", *values)


def _typed(f: Field) -> Column:
    if f.kind == "description":
        return P.join_descriptions(F.col(_DESC_ITEMS))
    if f.kind == "text":
        return F.col(_leaf(f))
    value = F.col(_value(f))
    if f.kind in ("coordinate", "time", "measure"):
        return value
    if f.kind == "rounded":
        return P.to_rounded_int(value)
    if f.kind == "index":
        return P.to_index(value)
    raise ValueError(f.kind)


def _problem(f: Field) -> Column | None:
    if f.kind == "description":
        return P.descriptions_are_bad(F.col(_DESC_VARIANT), F.col(_DESC_ITEMS))
    text = F.col(_leaf(f))
    if f.kind == "coordinate":
        return P.coordinate_is_bad(text, F.col(_value(f)))
    if f.kind in ("measure", "rounded", "index"):
        return P.number_is_bad(text, F.col(_value(f)))
    if f.kind == "time":
        return P.local_time_is_bad(text, F.col(_value(f)))
    if f.kind == "text" and f.raw in BOUNDED_TEXT_COLUMNS:
        return P.text_too_long(text, MAX_TEXT_LENGTH)
    return None


def rejection_reason(status_col: str = "status_code", payload_col: str = "payload") -> Column:
    """Why a landed response cannot be loaded, or NULL when it can.

    Expects the columns added by ``parse_payloads`` and ``with_leaves``.  The reason
    depends on ``spark_partition_id()``, which is not deterministic, so the optimizer
    does not push later filters below it; a pushed filter would parse the body again
    for every leaf it reads.
    """
    checks: list[tuple[Column, str]] = [
        (F.col(status_col).isNull() | (F.col(status_col) != 200), "http status not 200"),
        (F.col(payload_col).isNull(), "no body"),
        (F.col(_V).isNull(), "body is not one complete JSON object"),
    ]
    for f in DATA_FIELDS:
        bad = _problem(f)
        if bad is not None:
            checks.append((F.coalesce(bad, F.lit(False)), f"invalid {f.label}"))
    reason = F.coalesce(*[F.when(cond, F.lit(text)) for cond, text in checks])
    return F.when(F.spark_partition_id() >= 0, reason)


_HELPERS = [_V, _DESC_VARIANT, _DESC_ITEMS, *map(_leaf, _LEAF_FIELDS), *map(_value, _VALUE_FIELDS)]


def _planned_partitions(df: DataFrame) -> int:
    """Partitions into which the plan deals its rows, told without running it; 0 when only its scan decides."""
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.initialPlan()
    return plan.outputPartitioning().numPartitions()


def spread_for_parsing(responses: DataFrame) -> DataFrame:
    """Round-robin repartitions a batch input that arrives in fewer splits than cores.

    Parsing bodies is CPU-bound and costs far more than moving them once; an
    input already split at least as finely as the cluster's parallelism is
    left alone, so large inputs pay no extra shuffle.  The splits of a scan are
    counted; those of a shuffle are planned, as counting them would run it.
    """
    if responses.isStreaming:
        return responses
    cores = responses.sparkSession.sparkContext.defaultParallelism
    if (_planned_partitions(responses) or responses.rdd.getNumPartitions()) >= cores:
        return responses
    return responses.repartition(cores)


def with_rejection(responses: DataFrame) -> DataFrame:
    """Parses bodies, extracts leaves and adds ``reason`` (NULL for loadable responses)."""
    spread = spread_for_parsing(responses)
    return with_leaves(parse_payloads(spread)).withColumn("reason", rejection_reason())


def flatten_columns() -> list[Column]:
    """The 23 typed raw data columns, from the leaves of ``with_leaves``."""
    return [_typed(f).cast(f.dtype).alias(f.raw) for f in DATA_FIELDS]


def optional_columns(fields: tuple[Field, ...]) -> list[Column]:
    """Further fields of the body, which never cause a rejection: what is no finite number is NULL."""
    found = []
    for f in fields:
        text = F.try_variant_get(F.col(_V), f.path, "string")
        number = P.to_number(text)
        value = text if f.kind == "text" else F.when(P.is_finite(number), number)
        found.append(value.cast(f.dtype).alias(f.raw))
    return found


def validate_responses(responses: DataFrame) -> DataFrame:
    """One row per response that cannot be loaded: response_id, landed_at, reason."""
    checked = with_rejection(responses)
    return checked.where(F.col("reason").isNotNull()).select("response_id", "landed_at", "reason")


def flatten_payloads(responses: DataFrame, keep: tuple[str, ...] = ("response_id",)) -> DataFrame:
    """One row per loadable response: ``keep`` columns and the 23 raw data columns."""
    checked = with_rejection(responses)
    return checked.where(F.col("reason").isNull()).select(*keep, *flatten_columns())


def split_responses(responses: DataFrame, keep: tuple[str, ...] = ("response_id",)
                    ) -> tuple[DataFrame, DataFrame]:
    """(loadable rows flattened, rejected rows with their reason) from one parse."""
    checked = with_rejection(responses)
    good = checked.where(F.col("reason").isNull()).select(*keep, *flatten_columns())
    bad = checked.where(F.col("reason").isNotNull()).drop(*_HELPERS)
    return good, bad


def unknown_keys(responses: DataFrame) -> DataFrame:
    """(path, landed_at) for every key a body carries that the ingest does not read.

    Looks at the top level and directly inside location, current and
    current.air_quality when those are objects.
    """
    parsed = parse_payloads(responses).where(F.col(_V).isNotNull())
    frames = []
    for parent, known in KNOWN_PAYLOAD_KEYS.items():
        obj = F.col(_V) if parent == "" else F.try_variant_get(F.col(_V), f"$.{parent}", "variant")
        as_map = F.try_variant_get(obj, "$", "map<string,variant>")
        keys = parsed.select("landed_at", F.explode(F.map_keys(as_map)).alias("key"))
        keys = keys.where(~F.col("key").isin(*known))
        prefix = F.lit(f"{parent}.") if parent else F.lit("")
        frames.append(keys.select(F.concat(prefix, F.col("key")).alias("path"), "landed_at",
                                  F.lit(1).alias("_one")))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.drop("_one")


def build_payloads(staged: DataFrame) -> DataFrame:
    """A service body (``payload``, with ``status_code`` 200) for each staged row.

    Bodies have the service's shape: location, current and current.air_quality;
    the local time is written 'yyyy-MM-dd HH:mm', the description is split on
    ', ' back into its list, and NULL values are left out.
    """
    c = F.col
    location = F.struct(
        c("location_name").alias("name"), c("location_country").alias("country"),
        c("location_region").alias("region"), c("latitude").alias("lat"),
        c("longitude").alias("lon"), c("timezone_id").alias("timezone_id"),
        F.date_format("observation_timestamp", "yyyy-MM-dd HH:mm").alias("localtime"))
    air = F.struct(
        c("air_quality_co").alias("co"), c("air_quality_no2").alias("no2"),
        c("air_quality_o3").alias("o3"), c("air_quality_so2").alias("so2"),
        c("air_quality_pm2_5").alias("pm2_5"), c("air_quality_pm10").alias("pm10"),
        c("air_quality_us_epa_index").alias("us-epa-index"),
        c("air_quality_gb_defra_index").alias("gb-defra-index"))
    current = F.struct(
        c("temperature_c").alias("temperature"),
        F.split(c("weather_description"), ", ", -1).alias("weather_descriptions"),
        c("humidity_pct").alias("humidity"), c("wind_speed_kmh").alias("wind_speed"),
        c("pressure_mb").alias("pressure"), c("precip_mm").alias("precip"),
        c("visibility_km").alias("visibility"), c("uv_index").alias("uv_index"),
        air.alias("air_quality"))
    body = F.to_json(F.struct(location.alias("location"), current.alias("current")))
    return staged.select(body.alias("payload"), F.lit(200).alias("status_code"))
