"""Row-level constraint checks derived from a table's spec. Parquet does not enforce any of these constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY
from tillhouse.functions.payloads import try_cast_text, is_json_value
from tillhouse.functions.times import parse_time
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.schemas import JSON, TIMESTAMP_TYPE, TableSpec

KEY_RULE = "key"
LENGTH_RULE = "length"
JSON_RULE = "json"


def _any(conditions: list[Column]) -> Column:
    return F.array_contains(F.array(F.lit(False), *conditions), True).eqNullSafe(True)


def cast_to_declared_type(spec: TableSpec, name: str) -> Column:
    """Cast column ``name``, which may be a string, to its declared type. Values that fail to parse become null."""
    text = F.col(name).cast("string")
    return (
        parse_time(text)
        if spec.columns[name] == TIMESTAMP_TYPE
        else try_cast_text(text, spec.stored_types[name])
    )


def column_rules(spec: TableSpec, *kinds: str) -> dict[tuple[str, str], Column]:
    """Return violation conditions for stored values, keyed by (column, rule). Pass ``kinds`` to limit the rules."""
    rules = {}
    if LENGTH_RULE in kinds or not kinds:
        rules |= {
            (name, LENGTH_RULE): F.length(name) > limit
            for name, limit in spec.text_limits.items()
        }
    if JSON_RULE in kinds or not kinds:
        rules |= {
            (name, JSON_RULE): F.isnotnull(name) & ~is_json_value(name)
            for name in spec.columns_of_type(JSON)
        }
    return rules


def value_violations(spec: TableSpec) -> dict[str, Column]:
    """Return the type and length violation conditions, keyed by violation name, in order of reporting priority."""
    times = spec.columns_of_type(TIMESTAMP_TYPE)
    amounts = spec.columns_of_type(MONEY)
    return {
        "bad_time": _any(
            [
                F.col(name).isNotNull() & cast_to_declared_type(spec, name).isNull()
                for name in times
            ]
        ),
        "too_long": _any([*column_rules(spec, LENGTH_RULE).values()]),
        "bad_price": _any(
            [
                F.col(name).isNotNull() & cast_to_declared_type(spec, name).isNull()
                for name in amounts
            ]
        ),
    }


def first_violation(checks: dict[str, Column]) -> Column:
    """Return the name of the first violation condition in ``checks`` that is true, or null if none is."""
    return F.coalesce(*[F.when(condition, name) for name, condition in checks.items()])


def find_violations(
    batch_df: DataFrame, spec: TableSpec, existing_df: DataFrame
) -> DataFrame:
    """Return the invalid rows of ``batch_df``, each labeled with its first ``violation``.

    In addition to ``value_violations``, this checks for ``bad_json`` and, if the producer supplies the key,
    ``null_key`` and ``duplicate_key``. Every row whose key already exists in ``existing_df``, or appears more than once
    in the batch, is flagged as a duplicate.
    """
    checks = {
        "bad_json": _any([*column_rules(spec, JSON_RULE).values()]),
        **value_violations(spec),
    }
    df = batch_df
    if not spec.serial:
        key_counts = (
            batch_df.select(spec.key)
            .union(existing_df.select(spec.key))
            .groupBy(spec.key)
            .agg(F.count("*").alias("__uses"))
        )
        df = lookup_join(batch_df, key_counts.filter(F.col("__uses") > 1), spec.key)
        checks |= {
            "null_key": F.col(spec.key).isNull(),
            "duplicate_key": F.col("__uses").isNotNull(),
        }
    return df.select(
        *batch_df.columns, first_violation(checks).alias("violation")
    ).filter(F.col("violation").isNotNull())


def find_stored_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per violation in stored data: ``table_name``, ``row_key`` (string), ``column_name``, ``rule``."""

    def apply_rules(
        source_df: DataFrame, rules: dict[tuple[str, str], Column]
    ) -> DataFrame:
        labels = [
            F.when(is_violated, F.array(*map(F.lit, rule)))
            for rule, is_violated in rules.items()
        ]
        # explode_outer stops the optimizer from inferring an upstream filter that would evaluate every rule twice.
        exploded = source_df.select(
            spec.key, F.explode_outer(F.array(*labels)).alias("broken")
        ).filter(F.isnotnull("broken"))
        return exploded.select(
            F.lit(spec.name),
            F.col(spec.key).cast("string"),
            F.col("broken")[0],
            F.col("broken")[1],
        )

    keys_df = df.select(spec.key)
    keys_with_counts = lookup_join(
        keys_df, keys_df.groupBy(spec.key).count().filter(F.col("count") > 1), spec.key
    )
    key_violations = apply_rules(
        keys_with_counts,
        {(spec.key, KEY_RULE): F.isnull(spec.key) | F.isnotnull("count")},
    )
    return key_violations.union(apply_rules(df, column_rules(spec))).toDF(
        "table_name", "row_key", "column_name", "rule"
    )
