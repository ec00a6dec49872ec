"""Check source constraints on the replica and reconcile it with exports by row, range or sample."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.constraints import any_of, get_constraint_violation
from rowtide.functions.images import cast_json_value
from rowtide.functions.json import Json, parse_json
from rowtide.functions.text import ascii_lower, get_matching_names
from rowtide.functions.times import floor_to
from rowtide.operators.combine import union_by_name
from rowtide.operators.latest import is_live, get_latest_for_topic, live_records
from rowtide.operators.skew import salted_join
from rowtide.plans.current import get_current_rows
from rowtide.schemas import ROW_KEY
from rowtide.settings import Field, SourceTable
from rowtide.sources.files import materialize


def find_discrepancies(
    history: DataFrame, exports: Mapping[SourceTable, DataFrame]
) -> DataFrame:
    """Return rows that are missing, extra or different in the replica compared with the exports."""
    compared = union_by_name(
        _compare_with_export(history, table, export)
        for table, export in exports.items()
    )
    return compared.filter(F.col("status").isNotNull())


def range_checksums(
    history: DataFrame, table: SourceTable, export: DataFrame, range_size: int
) -> DataFrame:
    """Compare source and replica checksums per id range, without a row-level join.

    A checksum is the XOR of 128-bit row hashes, partially aggregated on each side before the shuffle.
    """
    row_json = F.to_json(F.struct(table.key, *(field.name for field in table.content)))
    checksum_parts = (F.bit_xor(F.xxhash64(F.lit(seed), row_json)) for seed in (1, 2))
    checksum = F.concat(*(F.lpad(F.hex(part), 16, "0") for part in checksum_parts))

    def summarize(rows: DataFrame, side: str) -> DataFrame:
        return rows.groupBy(floor_to(table.key, range_size).alias("range_start")).agg(
            F.count("*").alias(f"{side}_rows"), checksum.alias(f"{side}_checksum")
        )

    source = summarize(export, "source")
    replica = summarize(get_current_rows(history, table), "replica")
    return source.join(replica, "range_start", "full").select(
        "range_start",
        F.zeroifnull("source_rows").alias("source_rows"),
        F.zeroifnull("replica_rows").alias("replica_rows"),
        F.col("source_checksum").eqNullSafe(F.col("replica_checksum")).alias("in_sync"),
        "source_checksum",
        "replica_checksum",
    )


def sampled_drift(
    history: DataFrame,
    table: SourceTable,
    export: DataFrame,
    fraction: float,
    seed: int = 0,
) -> DataFrame:
    """Estimate the fraction of source rows that are missing or different in the replica.

    Rows are sampled by a hash of their id, so both sides select the same ids before any shuffle.
    """

    def is_sampled(key: str) -> Column:
        hash_bucket = F.pmod(
            F.xxhash64(F.lit(seed), F.col(key).cast("bigint")), F.lit(2**32)
        )
        return hash_bucket < fraction * 2**32

    sample = _compare_with_export(
        history.filter(is_sampled("id")),
        table,
        export.filter(is_sampled(table.key)),
        "left",
    )
    drift_flags = sample.select(
        F.col("status").isNotNull().cast("int").alias("drifted")
    )
    return union_by_name([export.select(F.lit(1).alias("in_source")), drift_flags]).agg(
        F.count("in_source").alias("source_rows"),
        F.count("drifted").alias("sampled_rows"),
        F.avg("drifted").alias("drift_share"),
    )


def constraint_violations(
    history: DataFrame, tables: Iterable[SourceTable]
) -> DataFrame:
    """Return the constraint violations of each live row, one per `field` and `rule`."""
    return union_by_name(_table_violations(history, table) for table in tables)


def _compare_with_export(
    history: DataFrame, table: SourceTable, export: DataFrame, how: str = "full"
) -> DataFrame:
    """Join the export and the replica on id; `status` is null where they match."""
    parsed, image = parse_json(get_latest_for_topic(history, table.topic), "data")
    values = F.struct(
        *(
            _comparable_value(image[field.name], field).alias(field.name)
            for field in table.content
        )
    )
    replica = parsed.select(
        "id", "source_ts_ms", F.when(is_live(), values).alias("replica")
    )
    names = [field.name for field in table.content]
    source = export.select(
        F.col(table.key).alias("id"), F.struct(*names).alias("source")
    )
    source_row = F.col("source")
    replica_row = F.col("replica")
    in_both = source_row.isNotNull() & replica_row.isNotNull()
    mismatches = {
        name: in_both & ~source_row[name].eqNullSafe(replica_row[name])
        for name in names
    }
    status = (
        F.when(in_both, F.when(any_of(mismatches.values()), "different"))
        .when(source_row.isNotNull(), "missing")
        .when(replica_row.isNotNull(), "extra")
    )
    return source.join(replica, "id", how).select(
        F.lit(table.topic).alias("topic"),
        "id",
        status.alias("status"),
        get_matching_names(mismatches).alias("differing_columns"),
        F.col("source_ts_ms").alias("replica_ts_ms"),
    )


def _comparable_value(value: Json, field: Field) -> Column:
    """Cast like `cast_json_value`, but keep overflowing numbers non-null so they compare unequal."""
    if not field.digits:
        return cast_json_value(value, field)
    widest_type = f"decimal(38,{field.digits[1]})"
    overflow_value = F.when(
        value.is_number(), F.lit(field.max_value + Decimal(1)).cast(widest_type)
    )
    return F.coalesce(value.number(widest_type), overflow_value)


def _table_violations(history: DataFrame, table: SourceTable) -> DataFrame:
    parsed, image = parse_json(live_records(history, table.topic), "data")

    def check_field(field: Field) -> Column:
        value = image[field.name]
        unique_value = (
            ascii_lower(value.string()) if field.unique else F.lit(None).cast("string")
        )
        parts = {
            "field": F.lit(field.name),
            "rule": get_constraint_violation(value, field),
            "claim": unique_value,
        }
        return F.struct(*(part.alias(name) for name, part in parts.items()))

    checks = parsed.select(
        *ROW_KEY, F.inline(F.array(*map(check_field, table.content)))
    )
    if not any(field.unique for field in table.content):
        return checks.dropna(subset="rule").drop("claim")
    checks = materialize(checks.dropna("all", subset=["rule", "claim"]), "findings")
    candidates = checks.dropna(subset="claim").withColumn("rule", F.lit("duplicate"))
    duplicate_values = (
        candidates.groupBy("field", "claim").count().filter(F.col("count") > 1)
    )
    duplicates = salted_join(
        candidates, duplicate_values, ["field", "claim"], ["id"], "left_semi"
    )
    return union_by_name([checks.dropna(subset="rule"), duplicates]).drop("claim")
