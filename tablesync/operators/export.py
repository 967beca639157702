"""Outbound payloads: compacted property bags packed into upload batches.

A payload is JSON ``{"inputs": [{"properties": {...}}, ...]}`` with at most 100
inputs.  Records are packed within the Spark partition they already live in: the
row position inside the partition (from ``monotonically_increasing_id``) gives the
payload number, so packing needs no sort and no ordering shuffle, and only full
payloads of 100 travel to the task that writes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.spec import ObjectSpec

BATCH_SIZE = 100
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField(
            "inputs",
            T.ArrayType(T.StructType([T.StructField("properties", T.MapType(T.StringType(), T.StringType()))])),
        )
    ]
)


def compact_properties(df: DataFrame, spec: ObjectSpec, key: str | None = "id") -> DataFrame:
    """``id, properties``: required properties always (even when null), optional ones
    only when neither null nor empty; text with only blanks counts as a value."""
    pairs = []
    for c in spec.text_columns:
        pairs += [F.lit(c), F.col(c)]
    required = F.array(*[F.lit(c) for c in spec.required_properties])
    bag = F.map_filter(
        F.create_map(*pairs),
        lambda k, v: F.array_contains(required, k) | (v.isNotNull() & (v != "")),
    )
    cols = ([F.col(key)] if key else []) + [bag.alias("properties")]
    return df.select(*cols)


def pack_payloads(records: DataFrame, size: int = BATCH_SIZE, index: str | None = None) -> DataFrame:
    """Group compacted records into payloads of at most ``size`` inputs.

    With ``index``, a column of numbers from 0, the payloads are the same however the records
    are partitioned.  Otherwise they are full wherever a partition still has ``size`` records left.
    """
    if index:
        in_order = F.array_sort(F.collect_list(F.struct(F.col(index).alias("at"), "properties")), lambda a, b: (a["at"] - b["at"]).cast("int"))
        inputs = F.transform(in_order, lambda r: F.struct(r["properties"].alias("properties")))
        grouped = records.groupBy(F.floor(F.col(index) / size).alias("_group")).agg(inputs.alias("inputs"))
        return grouped.select(F.to_json(F.struct("inputs")).alias("payload"), F.size("inputs").cast("int").alias("n_inputs"))
    mid = F.monotonically_increasing_id()
    part = F.shiftright(mid, 33)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    grouped = (
        records.select(F.col("properties"), mid.alias("_mid"))
        .select("properties", part.alias("_part"), F.floor(pos / size).alias("_group"))
        .groupBy("_part", "_group")
        .agg(F.collect_list(F.struct("properties")).alias("inputs"))
    )
    return grouped.select(
        F.to_json(F.struct("inputs")).alias("payload"), F.size("inputs").cast("int").alias("n_inputs")
    )


def write_payloads(payloads: DataFrame, path: str) -> DataFrame:
    """Write payloads as JSON text, one per line; returns them read back."""
    payloads.select("payload").write.text(path)
    back = payloads.sparkSession.read.text(path).withColumnRenamed("value", "payload")
    return back.select("payload", F.size(F.from_json("payload", PAYLOAD_SCHEMA).getField("inputs")).cast("int").alias("n_inputs"))


def export_batches(records: DataFrame, path: str, size: int = BATCH_SIZE, index: str | None = None) -> DataFrame:
    """Compacted records packed and written as payload text; returns what was written."""
    return write_payloads(pack_payloads(records, size, index), path)
