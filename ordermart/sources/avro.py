"""Writing and reading warehouse tables as Avro records.

The record schema is generated from the table's own Spark schema: key
fields are required, every other field is a union with null. Money keeps
its exact scale as an Avro decimal, timestamps keep microseconds, and dates
stay dates.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, DataType, DateType, DecimalType, DoubleType, FloatType,
                               IntegerType, LongType, StringType, StructType, TimestampType)

from ordermart.schemas import conform

# The Avro data source, named by class so it resolves without a short-name registration.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def _avro_type(t: DataType):
    if isinstance(t, StringType):
        return "string"
    if isinstance(t, LongType):
        return "long"
    if isinstance(t, IntegerType):
        return "int"
    if isinstance(t, DoubleType):
        return "double"
    if isinstance(t, FloatType):
        return "float"
    if isinstance(t, BooleanType):
        return "boolean"
    if isinstance(t, DecimalType):
        return {"type": "bytes", "logicalType": "decimal", "precision": t.precision, "scale": t.scale}
    if isinstance(t, TimestampType):
        return {"type": "long", "logicalType": "timestamp-micros"}
    if isinstance(t, DateType):
        return {"type": "int", "logicalType": "date"}
    raise TypeError(f"no Avro mapping for {t.simpleString()}")


def avro_schema(schema: StructType, name: str, keys: Sequence[str] = (),
                namespace: str = "ordermart.warehouse") -> str:
    """Avro record schema (JSON text) for a Spark schema; non-key fields are nullable."""
    fields = []
    for f in schema.fields:
        t = _avro_type(f.dataType)
        if f.name in keys:
            fields.append({"name": f.name, "type": t})
        else:
            fields.append({"name": f.name, "type": ["null", t], "default": None})
    return json.dumps({"type": "record", "name": name, "namespace": namespace, "fields": fields})


def write_avro(df: DataFrame, path: str, name: str, keys: Sequence[str] = ()) -> str:
    """Write ``df`` as Avro records under ``path``; returns the record schema used."""
    schema = avro_schema(df.schema, name, keys)
    df.write.format(AVRO_FORMAT).option("avroSchema", schema).mode("errorifexists").save(path)
    return schema


def read_avro(spark: SparkSession, path: str, record_schema: str, schema: StructType) -> DataFrame:
    """Read Avro records with their record schema, typed as the table's Spark schema."""
    raw = spark.read.format(AVRO_FORMAT).option("avroSchema", record_schema).load(path)
    return conform(raw, schema)
