"""The incident topic: message encoding, decoding and stream I/O.

Messages are unkeyed JSON objects of the 22-field incident schema. The same
functions serve a Kafka topic and a landed copy of one (Parquet or JSON-lines
files with Kafka's columns), so jobs can be tested without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashstar.schemas import INCIDENT_FIELDS, INCIDENT_SCHEMA, TOPIC_SCHEMA

MALFORMED = "malformed_json"


def value_text_sql(value: str = "value") -> str:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    return f"make_valid_utf8(CAST({value} AS STRING))"


def one_value_sql(text: str) -> str:
    """True if ``text`` is one JSON value and nothing after it.

    Spark's parser ignores what follows the first value. Here the text is put into
    an object before a mark that it can't contain, which is found only if the
    text ends where its value does.
    """
    return f"""from_json(concat('{{"v":', {text}, ',"end":"', md5({text}), '"}}'), 'end string').end = md5({text})"""


def malformed_sql(value: str = "value") -> str:
    """True unless ``value`` is valid UTF-8 holding exactly one JSON object.

    ``json_object_keys`` is null for invalid JSON, for any top-level value that
    is not an object (``null``, ``[]``) and for a leading byte-order mark. Text
    after the object's closing brace also counts as malformed.
    """
    text = f"CAST({value} AS STRING)"
    return (
        f"({value} IS NULL OR NOT coalesce(is_valid_utf8({text}), false) OR json_object_keys({text}) IS NULL "
        f"OR NOT coalesce({text} rlike r'\\}}[\\t\\n\\r ]*\\z' AND {one_value_sql(text)}, false))"
    )


def decode_incidents(messages: DataFrame, keep: list[str] | tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Parse ``value`` into the 22 incident fields and flag malformed messages.

    Columns: ``keep``, ``reason`` ('malformed_json' or null), then the 22
    fields. Absent keys and JSON nulls give null; unknown keys are ignored;
    string fields take non-string JSON values as their JSON text; counts take
    JSON integers within 32 bits and null for anything else. A malformed
    message has all 22 fields null.
    """
    kept = [f"`{k}`" for k in keep]
    schema = INCIDENT_SCHEMA.simpleString()
    parsed = messages.selectExpr(
        *kept,
        f"CASE WHEN {malformed_sql()} THEN '{MALFORMED}' END AS reason",
        f"CASE WHEN NOT {malformed_sql()} THEN from_json(CAST(value AS STRING), '{schema}') END AS _m",
    )
    return parsed.selectExpr(*kept, "reason", *[f"_m.`{f}` AS `{f}`" for f in INCIDENT_FIELDS])


def encode_incidents(incidents: DataFrame, keep: list[str] | tuple[str, ...] = ("incident_id",)) -> DataFrame:
    """One JSON object per incident with all 22 fields; nulls are written, not omitted."""
    fields = ", ".join(f"`{f}`" for f in INCIDENT_FIELDS)
    value = f"to_json(struct({fields}), map('ignoreNullFields', 'false')) AS value"
    return incidents.selectExpr(*[f"`{k}`" for k in keep], value)


# Stream and batch I/O -------------------------------------------------------------


def read_topic_stream(
    spark: SparkSession,
    source: str,
    topic: str | None = None,
    bootstrap_servers: str | None = None,
    options: dict[str, str] | None = None,
    file_format: str = "parquet",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming frame with Kafka's columns.

    With ``bootstrap_servers`` it subscribes to ``topic`` on Kafka (the
    connector jar must be on the class path); otherwise ``source`` is a folder
    of landed message files read as a file stream. Offsets or files already
    committed to the query's checkpoint are never read again.
    """
    opts = dict(options or {})
    if bootstrap_servers:
        reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
        reader = reader.option("subscribe", topic or source).option("startingOffsets", opts.pop("startingOffsets", "earliest"))
        return reader.options(**opts).load()
    reader = spark.readStream.schema(TOPIC_SCHEMA).format(file_format)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.options(**opts).load(source)


#: Bits of an offset that count the messages of one publish within a partition; those above number the publishes.
_PUBLISH_BITS = 33


def claim_publish(spark: SparkSession, target: str) -> int:
    """A number for one publish to the landed topic at ``target``, higher than all before it.

    Creating its marker file claims it, so two publishes never get the same one.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{target}/_publishes")
    fs = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    claimed = [int(found.getPath().getName()) for found in (fs.listStatus(folder) if fs.exists(folder) else [])]
    number = max(claimed, default=-1) + 1
    if not claimed and fs.exists(folder.getParent()):
        # Files that were landed in another way may hold any offsets.
        highest = spark.read.schema(TOPIC_SCHEMA).parquet(target).agg(F.max("offset")).first()[0]
        number = 0 if highest is None else (highest >> _PUBLISH_BITS) + 1
    while not fs.createNewFile(jvm.org.apache.hadoop.fs.Path(folder, f"{number:012d}")):
        number += 1
    return number


def placed_messages(messages: DataFrame, publish: int, topic: str = "collision_events", keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """``value`` as messages with Kafka's columns; each gets a place that no other publish gives out.

    Columns named in ``keep`` travel as message headers.
    """
    within = (1 << _PUBLISH_BITS) - 1
    landed = messages.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (F.lit(publish << _PUBLISH_BITS) + F.monotonically_increasing_id().bitwiseAND(F.lit(within))).alias("offset"),
        F.localtimestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
        *[F.col(c) for c in keep],
    )
    if not keep:
        return landed
    headers = F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value")) for c in keep])
    return landed.withColumn("headers", headers).drop(*keep)


def write_topic(
    messages: DataFrame,
    target: str,
    topic: str | None = None,
    bootstrap_servers: str | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Publish ``value`` (and ``key`` if present) as unkeyed messages.

    With ``bootstrap_servers`` the rows go to Kafka; otherwise they are appended
    to ``target`` as Parquet files with Kafka's columns, which
    ``read_topic_stream`` reads back. Offsets there continue after earlier publishes.
    """
    if bootstrap_servers:
        out = messages.select(F.col("value").cast("string").alias("value"))
        (
            out.write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic or target)
            .options(**(options or {}))
            .save()
        )
        return
    publish = claim_publish(messages.sparkSession, target)
    placed_messages(messages, publish, topic or "collision_events").write.mode("append").parquet(target)


# Reference SQL (DuckDB) -----------------------------------------------------------


def _decoded_field_sql(name: str, kind: str) -> str:
    path = f"'$.{name}'"
    if kind == "int":
        return f"CASE WHEN json_type(v, {path}) IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(v, {path}) AS INTEGER) END"
    if kind == "array":
        return f"CASE WHEN json_type(v, {path}) = 'ARRAY' THEN CAST(json_extract(v, {path}) AS VARCHAR[]) END"
    return f"json_extract_string(v, {path})"


def decoded_messages_sql(source: str = "incident_topic") -> str:
    """Every message of ``source`` with partition, offset, arrival, text, reason and the 22 fields."""
    kinds = {f.name: ("int" if f.dataType.simpleString() == "int" else "array" if f.dataType.simpleString().startswith("array") else "str") for f in INCIDENT_SCHEMA.fields}
    fields = ", ".join(f"{_decoded_field_sql(n, k)} AS {n}" for n, k in kinds.items())
    return f"""
SELECT "partition", "offset", arrival, value_text, CASE WHEN bad THEN '{MALFORMED}' END AS reason, {fields}
FROM (SELECT *, CASE WHEN NOT bad THEN value_text END AS v
      FROM (SELECT *, CASE WHEN coalesce(json_valid(value_text), false)
                           THEN json_type(value_text) <> 'OBJECT' ELSE true END AS bad
            FROM (SELECT "partition", "offset", "timestamp" AS arrival, try(decode(value)) AS value_text
                  FROM {source})))
"""


DECODE_INCIDENT_MESSAGES_SQL = f"""
SELECT "partition", "offset", reason, {", ".join(INCIDENT_FIELDS)} FROM ({decoded_messages_sql()})
"""
