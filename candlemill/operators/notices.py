"""Parse and classify object store notifications for written files."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.cells import prevent_inlining
from candlemill.functions.dates import format_date

# The raw layer's prefix within a bucket, and the object key format of a landed file.
RAW_PREFIX = "raw/"
RAW_FILE_STEM = "dados"
RAW_FILE_KEY_PATTERN = (
    rf"\A{RAW_PREFIX}data_particao=([^/]+)/ticker=([^/]+)/{RAW_FILE_STEM}\.parquet\z"
)

# Records are initially read as strings, so that a malformed later record cannot invalidate the first.
_ENVELOPE_SCHEMA = "array<struct<Records: array<string>, mark: string>>"
_RECORD_SCHEMA = "s3 struct<bucket: struct<name: string>, object: struct<key: string>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def classify_events(events: DataFrame) -> DataFrame:
    """Parse the first record of each delivered event and assign an ``outcome``.

    The outcome is ``trigger`` for a file in the raw layer, ``ignored`` for any other file and
    ``error`` if the bucket or key is missing. Only errors keep their ``payload``.
    """
    first_record = F.from_json(
        F.get("records", 0), _RECORD_SCHEMA, _STRICT_JSON_OPTIONS
    )
    parsed = _with_records(events).withColumn("record", prevent_inlining(first_record))
    bucket = F.col("record.s3.bucket.name")
    key = F.col("record.s3.object.key")
    is_valid = bucket.isNotNull() & key.isNotNull()
    outcome = (
        F.when(~is_valid, "error")
        .when(key.startswith(RAW_PREFIX), "trigger")
        .otherwise("ignored")
    )
    return parsed.select(
        "event_id",
        "event_time",
        outcome.alias("outcome"),
        F.when(is_valid, bucket).alias("bucket"),
        F.when(is_valid, key).alias("object_key"),
        F.when(is_valid, F.size("records") - 1).alias("skipped_records"),
        F.when(~is_valid, F.col("payload")).alias("payload"),
    )


def get_trigger_events(events: DataFrame) -> DataFrame:
    """Return the events that trigger a refine run, deduplicating redeliveries."""
    triggers = classify_events(events).where(F.col("outcome") == "trigger")
    return triggers.select("event_id", "event_time", "bucket", "object_key").distinct()


def decoded_object_key() -> Column:
    """Decode ``%3D`` to ``=`` in the object key, since the store usually URL-encodes it."""
    return F.replace("object_key", F.lit("%3D"), F.lit("="))


def get_raw_file_notifications(events: DataFrame) -> DataFrame:
    """Return the distinct events for landed raw files, with each file's partition and ticker."""
    parsed = classify_events(events).select(
        "event_id",
        "event_time",
        F.regexp_extract(decoded_object_key(), RAW_FILE_KEY_PATTERN, 1).alias(
            "data_particao"
        ),
        F.regexp_extract(decoded_object_key(), RAW_FILE_KEY_PATTERN, 2).alias("ticker"),
    )
    return parsed.where(F.col("ticker") != "").distinct()


def with_event_day(events: DataFrame) -> DataFrame:
    """Add ``event_day``, the partition column for stored events."""
    return events.withColumn("event_day", format_date(F.col("event_time")))


def _with_records(events: DataFrame) -> DataFrame:
    """Add ``records`` as JSON strings; null unless the payload is one object whose first record is an object.

    ``from_json`` ignores anything after the first value. To detect trailing text, the payload is
    wrapped in an array ending in a random sentinel: such text either fails the parse or shifts the
    sentinel from the second position.
    """
    sentinel = uuid.uuid4().hex
    wrapped_payload = F.concat(
        F.lit("["), "payload", F.lit(f',{{"mark":"{sentinel}"}}]')
    )
    envelope = F.from_json(wrapped_payload, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    is_well_formed = F.get("envelope", 1)["mark"] == sentinel
    # Read as a string, a double-encoded record looks like a real one, but its payload always has escapes.
    is_double_encoded = F.col("payload").contains("\\") & F.isnull(
        F.get_json_object("payload", "$.Records[0].s3")
    )
    records = F.when(
        is_well_formed & ~is_double_encoded, F.get("envelope", 0)["Records"]
    )
    return events.withColumn("envelope", prevent_inlining(envelope)).withColumn(
        "records", records
    )
