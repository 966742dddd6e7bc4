"""Second chances for quarantined messages, and where the validators disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.contracts import ENVELOPE_STRINGS
from rivulet.functions import json as J
from rivulet.functions.columns import let, not_blank, parse_rfc3339
from rivulet.operators.validation import validate_messages
from rivulet.tables import DOMAINS

# What the contracts let stand for a null field, as JSON.
DEFAULTS = {
    "user_activity": {"experiment_assignments": "[]", "event_properties": "{}"},
    "orders": {"discount_amount": "0", "shipping_amount": "0", "tax_amount": "0", "items": "[]", "event_properties": "{}"},
    "payments": {"payment_attempt": "1", "event_properties": "{}"},
    "device_telemetry": {"threshold_breached": "false", "event_properties": "{}"},
}
ITEM_DEFAULTS = {"discount_amount": "0"}


def _filled(members: Column, defaults: dict[str, str]) -> Column:
    """A map of members in which null ones take their default."""
    known = F.create_map(*[F.lit(x) for pair in defaults.items() for x in pair])
    return F.transform_values(members, lambda k, v: F.when(J.is_null(J.type_of(v)), F.coalesce(F.try_parse_json(F.try_element_at(known, k)), v)).otherwise(v))


def _item(item: Column) -> Column:
    return F.when(J.is_object(J.type_of(item)), F.to_json(_filled(J.object_entries(item), ITEM_DEFAULTS))).otherwise(F.to_json(item))


def _with_item_defaults(members: Column) -> Column:
    def fill(name: Column, value: Column) -> Column:
        items = F.transform(F.try_variant_get(value, "$", "array<variant>"), _item)
        return F.when((name == "items") & J.is_array(J.type_of(value)), F.parse_json(F.concat(F.lit("["), F.array_join(items, ","), F.lit("]")))).otherwise(value)

    return F.transform_values(members, fill)


def _with_text(members: Column, name: str, text: Column) -> Column:
    """Sets a member that is absent, null or an empty string; any other value is kept."""
    given = F.try_element_at(members, F.lit(name))
    missing = given.isNull() | J.is_null(J.type_of(given)) | (J.is_string(J.type_of(given)) & (J.as_string(given) == ""))
    others = F.map_filter(members, lambda k, _: k != name)
    return F.when(F.coalesce(missing, F.lit(True)) & text.isNotNull(), F.map_concat(others, F.create_map(F.lit(name), text.cast("variant")))).otherwise(members)


def repaired_members(members: Column, domain: str, trace_id: Column) -> Column:
    """The members of a message of ``domain`` with everything filled that its contract and the envelope rules can fill."""
    def keyed(filled: Column) -> Column:
        key = F.try_element_at(filled, F.lit(DOMAINS[domain]["key"]))
        own = F.when(J.is_string(J.type_of(key)) & (J.as_string(key) != ""), J.as_string(key))
        return _with_text(filled, "partition_key", own)

    filled = _filled(members, DEFAULTS[domain])
    filled = _with_item_defaults(filled) if domain == "orders" else filled
    return let(let(filled, keyed), lambda m: _with_text(m, "trace_id", trace_id))


def repair_messages(quarantined: DataFrame) -> DataFrame:
    """Fills what can be filled in quarantined messages and validates them again.

    Takes the log position, domain and ``value`` of the messages. Null fields with a contract default take it; a missing trace_id is
    made from the log position, so it is the same on every run; a missing partition_key is the domain's key. Nothing else changes,
    and malformed values stay as they are. ``value`` is the message after repair, ``original`` as it was; ``violations`` are those
    that remain.
    """
    place = F.concat_ws("/", "topic", F.col("partition").cast("string"), F.col("offset").cast("string"))
    trace_id = F.concat(F.lit("trace_"), F.md5(place.cast("binary")))

    def by_domain(message: Column) -> Column:
        text = F.lit(None).cast("string")
        for domain in DEFAULTS:
            text = F.when(F.col("domain") == domain, F.to_json(repaired_members(J.object_entries(message), domain, trace_id))).otherwise(text)
        return text

    repaired = let(J.parse_object(J.sound_text_of(F.col("value"))), by_domain)
    filled = quarantined.select("topic", "partition", "offset", F.col("value").alias("original"), F.coalesce(F.encode(repaired, "UTF-8"), F.col("value")).alias("value"))
    trace = let(J.member(J.parse_object(J.sound_text_of(F.col("value"))), "trace_id"), lambda m: F.when(J.is_string(J.type_of(m)), J.as_string(m)))
    return validate_messages(filled).withColumn("trace_id", trace)


def envelope_check(text: Column) -> Column:
    """Whether a message is one JSON object whose envelope strings are not blank, whose times are full RFC 3339 date-times and whose
    schema version is a positive integer. Nothing else counts."""
    names = (*ENVELOPE_STRINGS, "event_time", "ingestion_time", "schema_version")

    def judge(m: Column) -> Column:
        version, kind = m["schema_version"], J.type_of(m["schema_version"])
        ok = J.is_integral(version, kind) & (J.as_double(version) > 0)
        for name in names[:-1]:
            value = J.as_string(m[name])
            fits = parse_rfc3339(value).isNotNull() if name.endswith("_time") else not_blank(value)
            ok = ok & J.is_string(J.type_of(m[name])) & fits
        return F.coalesce(ok, F.lit(False))

    return let(J.parse_object(text), lambda v: let(F.struct(*[J.member(v, n).alias(n) for n in names]), judge))


def validator_disagreements(log: DataFrame) -> DataFrame:
    """The messages on which three validators do not all agree: the published contract with formats unchecked, the same with
    date-times and dates checked, and the envelope check."""
    def without(violations: Column, *rules: str) -> Column:
        return F.forall(violations, lambda v: F.substring_index(v, ":", -1).isin(*rules))

    envelope = F.coalesce(envelope_check(J.sound_text_of(F.col("value"))), F.lit(False))
    verdicts = let(F.col("violations"), lambda v: F.struct(
        without(v, "format", "blank").alias("contract_valid"), without(v, "blank").alias("strict_valid"), envelope.alias("envelope_valid")))
    # A filter on generated rows stays above the validation, which would otherwise run once more inside the filter.
    judged = validate_messages(log).select("topic", "partition", "offset", "domain", F.explode_outer(F.array(verdicts)).alias("v"))
    return judged.filter("v.contract_valid <> v.strict_valid or v.strict_valid <> v.envelope_valid").select("topic", "partition", "offset", "domain", "v.*")
