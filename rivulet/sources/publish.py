"""Publishing domain rows as keyed messages: envelope stamping, JSON encoding and key partitioning.

The partition of a key is the standard keyed producer's choice, murmur2 of the key bytes (seed 0x9747b28c)
masked to 31 bits, modulo the partition count. It is written as a Spark expression over the hex form of the
key, with 32-bit arithmetic done in 64-bit integers and masked, so it runs on executors without Python and
agrees with what a producer client computes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.columns import utc_truncate
from rivulet.operators.sequence import blocked_row_number
from rivulet.tables import DOMAINS

MURMUR_SEED = 0x9747B28C
MURMUR_M = 0x5BD1E995
MASK32 = 0xFFFFFFFF
MASK31 = 0x7FFFFFFF

ENVELOPE_COLUMNS = (
    "event_id",
    "event_type",
    "event_time",
    "ingestion_time",
    "producer_version",
    "schema_version",
    "source_system",
    "partition_key",
    "trace_id",
)

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "timeZone": "UTC",
    "dateFormat": "yyyy-MM-dd",
}


def _mul(a: Column, b: int) -> Column:
    return (a * F.lit(b)).bitwiseAND(F.lit(MASK32))


def _byte(hx: Column, i: Column) -> Column:
    """Byte ``i`` (0-based) of a key given as its hex string."""
    return F.conv(F.substring(hx, i * 2 + 1, 2), 16, 10).cast("bigint")


def murmur2(key: Column) -> Column:
    """Kafka's murmur2 hash of binary ``key`` as an unsigned 32-bit value in a bigint."""
    hx = F.hex(key)
    n = F.octet_length(key)
    chunks = F.when(n >= 4, F.sequence(F.lit(0), (F.floor(n / 4) - 1).cast("int"))).otherwise(F.array().cast("array<int>"))

    def step(h: Column, j: Column) -> Column:
        w = F.substring(hx, j * 8 + 1, 8)
        little = F.concat(F.substring(w, 7, 2), F.substring(w, 5, 2), F.substring(w, 3, 2), F.substring(w, 1, 2))
        k = F.conv(little, 16, 10).cast("bigint")
        k = _mul(k, MURMUR_M)
        k = k.bitwiseXOR(F.shiftright(k, 24))
        k = _mul(k, MURMUR_M)
        return _mul(h, MURMUR_M).bitwiseXOR(k)

    h0 = F.lit(MURMUR_SEED).cast("bigint").bitwiseXOR(n.cast("bigint"))
    h = F.aggregate(chunks, h0, step)
    rem = n % 4
    base = n - rem
    h = F.when(rem >= 3, h.bitwiseXOR(F.shiftleft(_byte(hx, base + 2), 16))).otherwise(h)
    h = F.when(rem >= 2, h.bitwiseXOR(F.shiftleft(_byte(hx, base + 1), 8))).otherwise(h)
    h = F.when(rem >= 1, _mul(h.bitwiseXOR(_byte(hx, base)), MURMUR_M)).otherwise(h)
    h = h.bitwiseXOR(F.shiftright(h, 13))
    h = _mul(h, MURMUR_M)
    return h.bitwiseXOR(F.shiftright(h, 15))


def key_partition(key: Column, partitions: int) -> Column:
    """The partition a keyed producer picks for binary ``key``: (murmur2 & 0x7fffffff) mod ``partitions``."""
    return F.pmod(murmur2(key).bitwiseAND(F.lit(MASK31)), F.lit(partitions)).cast("int")


def message_key(partition_key: Column | str = "partition_key") -> Column:
    """The key bytes; a missing key fails the job rather than being sent as text."""
    c = F.col(partition_key) if isinstance(partition_key, str) else partition_key
    return F.when(c.isNull(), F.raise_error(F.lit("partition_key is required to publish an event"))).otherwise(F.encode(c, "UTF-8"))


def message_value(df: DataFrame, json_columns: Sequence[str] = ("event_properties",)) -> Column:
    """Compact UTF-8 JSON of the whole row: nulls written, UTC second timestamps, decimals as numbers, and
    the named JSON-text columns embedded as objects."""
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in json_columns and isinstance(f.dataType, T.StringType):
            c = F.try_parse_json(c)
        fields.append(c.alias(f.name))
    return F.encode(F.to_json(F.struct(*fields), JSON_OPTIONS), "UTF-8")


def partition_by_key(df: DataFrame, partitions: int = 3, key: str = "partition_key",
                     order: Sequence[str] = ("ingestion_time", "event_id"), block_seconds: int = 1) -> DataFrame:
    """Assigns each row its key partition and its 0-based position in that partition by ``order``.

    A key partition holds a third of the rows, so the position is a blocked row number over ingestion-time
    buckets rather than one window over the whole partition.
    """
    with_part = df.withColumn("partition", key_partition(F.encode(F.col(key), "UTF-8"), partitions))
    return blocked_row_number(with_part, ["partition"], utc_truncate(order[0], block_seconds), order, "position")


def encode_events(df: DataFrame, domain: str, partitions: int = 3) -> DataFrame:
    """Keyed messages of one domain: topic, key partition, key bytes and JSON value."""
    topic = DOMAINS[domain]["topic"]
    key = message_key()
    return df.select(
        F.lit(topic).alias("topic"),
        key_partition(key, partitions).alias("partition"),
        key.alias("key"),
        message_value(df).alias("value"),
    )


def publish_events(frames: dict[str, DataFrame], partitions: int = 3) -> DataFrame:
    """Messages of all domains, each routed to its topic and key partition."""
    out = None
    for domain, df in frames.items():
        enc = encode_events(df, domain, partitions)
        out = enc if out is None else out.unionByName(enc)
    return out


FILES_PER_PARTITION = 64


def write_messages(messages: DataFrame, path: str | None = None, kafka_options: dict[str, str] | None = None) -> None:
    """Writes messages to Kafka (``kafka_options`` with bootstrap servers) or to topic-partitioned files.

    Offline the layout is ``topic=<t>/partition=<p>``, so equal keys share one directory, as in the log. Up to
    ``FILES_PER_PARTITION`` tasks write each directory, and a key with very many messages is spread over them.
    """
    if kafka_options is not None:
        writer = messages.write.format("kafka")
        for k, v in kafka_options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    part = F.pmod(F.xxhash64("key", "value"), F.lit(FILES_PER_PARTITION))
    messages.repartition("topic", "partition", part).write.mode("errorifexists").partitionBy("topic", "partition").parquet(path)


def with_envelope(
    df: DataFrame,
    domain: str,
    producer_version: str,
    schema_version: int,
    source_system: str,
    clock,
) -> DataFrame:
    """Stamps domain rows with the nine envelope fields.

    Ids are md5 digests of the row's canonical JSON, so a retried row keeps its id and trace; the clock is a
    parameter, so runs are repeatable. A trace id or partition key that the row already has is kept. ``event_time`` is cut to whole seconds, falling back to the clock.
    """
    spec = DOMAINS[domain]
    event_type = spec["event_type"]
    domain_cols = [c for c in df.columns if c not in ENVELOPE_COLUMNS]
    whole = JSON_OPTIONS | {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}  # rows can differ in microseconds only
    row_json = F.to_json(F.struct(*[F.col(c) for c in df.columns]), whole)
    given = lambda c, made: F.coalesce(F.col(c).cast("string"), made) if c in df.columns else made
    now = F.lit(clock).cast("timestamp")
    event_time = F.col("event_time") if "event_time" in df.columns else F.lit(None).cast("timestamp")
    envelope = [
        F.concat(F.lit(event_type + "_"), F.md5(F.concat(F.lit("event:"), row_json))).alias("event_id"),
        F.lit(event_type).alias("event_type"),
        utc_truncate(F.coalesce(event_time, now), 1).alias("event_time"),
        utc_truncate(now, 1).alias("ingestion_time"),
        F.lit(producer_version).alias("producer_version"),
        F.lit(schema_version).cast("int").alias("schema_version"),
        F.lit(source_system).alias("source_system"),
        given("partition_key", F.col(spec["key"]).cast("string")).alias("partition_key"),
        given("trace_id", F.concat(F.lit("trace_"), F.md5(F.concat(F.lit("trace:"), row_json)))).alias("trace_id"),
    ]
    return df.select(*envelope, *[F.col(c) for c in domain_cols])
