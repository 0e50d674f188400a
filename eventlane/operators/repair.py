"""Repairing quarantined device events, where nothing has to be guessed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlane import functions as fx
from eventlane.functions import checks
from eventlane.operators.payload_schema import payload_variant
from eventlane.schemas import COORDINATES, DEVICE, EVENT_FIELDS

_OBJECT = "map<string, variant>"
# The event with everything as text, so that each part can be read as it came.
_LOOSE_EVENT = "array<struct<eventId: string, eventOffset: string, eventPublisher: string, data: string, eventTime: string>>"
_LOOSE_DEVICES = "array<struct<deviceId: string, name: string, age: string>>"
WHOLE_NUMBER = r"^-?[0-9]+\z"


def _absent(v: Column) -> Column:
    """No value, or a JSON null."""
    return v.isNull() | (F.schema_of_variant(v) == "VOID")


def _is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", _OBJECT).isNotNull()


def _age_fits(age: Column) -> Column:
    """A 32-bit integer, as a number or as text of nothing but its digits."""
    kind, text = F.schema_of_variant(age), F.try_variant_get(age, "$", "string")
    return kind.isin("BIGINT", "STRING") & text.rlike(WHOLE_NUMBER) & text.try_cast("int").isNotNull()


def repairable(v: Column) -> Column:
    """Whether an event, read as VARIANT, has no fault but a single device in
    place of the list, and ages given as text."""
    get = lambda of, path, kind="variant": F.try_variant_get(of, path, kind)
    devices = get(v, "$.data.devices")
    elements = F.coalesce(get(v, "$.data.devices", "array<variant>"), F.array(devices))
    good = lambda d: _absent(d) | (_is_object(d) & (_absent(get(d, "$.age")) | _age_fits(get(d, "$.age"))))
    fits = _absent(get(v, "$.data")) | (_is_object(get(v, "$.data")) & (_absent(devices) | F.forall(elements, good)))
    return F.coalesce(_is_object(v) & fits, F.lit(False))


def repaired_event(text: Column) -> Column:
    """The event in a repairable payload, as the declared schema has it. Spark
    reads a lone object as a list of one, which is just the repair wanted."""
    event = F.get(F.from_json(text, _LOOSE_EVENT), F.lit(0))
    devices = F.from_json(F.from_json(event["data"], "devices string")["devices"], _LOOSE_DEVICES)
    whole = F.transform(devices, lambda d: F.when(d.isNotNull(), F.struct(d["deviceId"].alias("deviceId"), d["name"].alias("name"), d["age"].try_cast("int").alias("age"))))
    data = F.when(event["data"].isNotNull(), F.struct(whole.cast(f"array<{DEVICE.simpleString()}>").alias("devices")))
    return F.struct(*(data.alias(f) if f == "data" else event[f].alias(f) for f in EVENT_FIELDS))


def repair(quarantined: DataFrame) -> DataFrame:
    """Quarantined records (coordinates, ``reason``, ``value``), batch or stream,
    with ``repaired`` and the fields of the repaired event, null if it couldn't
    be. A list of one event counts as that event, a single device as a list of
    it, and an age in digits as its number; any other fault leaves the whole
    record as it is. Compute it within
    :func:`eventlane.operators.payload_schema.exact_variants`."""
    keep = [*COORDINATES, "reason", "value"]
    v = payload_variant(F.col("value"))
    only = F.try_variant_get("_v", "$", "array<variant>")
    read = quarantined.select(*keep, F.inline(F.array(F.struct(v.alias("_v")))))
    event = F.when(F.size(only) == 1, F.get(only, F.lit(0))).otherwise(F.col("_v"))
    judged = read.select(*keep, F.inline(F.array(F.struct((F.col("reason").isin(checks.UNPARSABLE, checks.TYPE) & repairable(event)).alias("repaired")))))
    fields = F.when(F.col("repaired"), repaired_event(fx.payload_text("value")))
    return judged.select(*keep, "repaired", fields.alias("_e")).select(*keep, "repaired", *(F.col("_e")[f].alias(f) for f in EVENT_FIELDS))
