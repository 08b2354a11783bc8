"""Audit the raw tables against their declared constraints without rejecting or modifying any rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.constraints import (
    KEY_RULE,
    LENGTH_RULE,
    column_rules,
    find_stored_violations,
)
from tillhouse.sources.schemas import RAW_TABLES, TableSpec
from tillhouse.sources.warehouse import MARTS_NAMESPACE, Warehouse


def _compute_rule_coverage(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per rule with the column's non-null count and, for length rules, its maximum length."""

    def build_rule_stats(column: str, rule: str) -> Column:
        max_length = (
            F.max(F.length(column)) if rule == LENGTH_RULE else F.lit(None).cast("int")
        )
        key_columns = (
            F.lit(spec.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
        )
        return F.struct(
            *key_columns,
            F.count(column).alias("filled_rows"),
            max_length.alias("longest"),
        )

    rule_stats = [
        build_rule_stats(*rule) for rule in [(spec.key, KEY_RULE), *column_rules(spec)]
    ]
    return df.agg(F.array(*rule_stats).alias("rules")).select(F.inline("rules"))


def audit_constraints(warehouse: Warehouse) -> DataFrame:
    """Overwrite ``raw_violations`` with all constraint violations in the raw tables and return a summary per rule."""
    tables = [(warehouse.raw(spec.name).read(), spec) for spec in RAW_TABLES]
    violations = reduce(
        DataFrame.union, [find_stored_violations(*table) for table in tables]
    )
    has_serial_key = F.col("table_name").isin(
        [spec.name for spec in RAW_TABLES if spec.serial]
    )
    sort_key = F.struct(
        F.when(has_serial_key, F.col("row_key").try_cast("bigint")), "row_key"
    )
    first_key = F.min(F.when(F.isnotnull("row_key"), sort_key))["row_key"]
    rule_keys = ["table_name", "column_name", "rule"]
    failures = (
        warehouse.replace_table(MARTS_NAMESPACE, "raw_violations", violations)
        .groupBy(rule_keys)
        .agg(F.count("*").alias("failed_rows"), first_key.alias("first_failed_key"))
    )
    return (
        reduce(DataFrame.union, [_compute_rule_coverage(*table) for table in tables])
        .join(failures, rule_keys, "left")
        .select(
            *rule_keys,
            "filled_rows",
            F.zeroifnull("failed_rows").alias("failed_rows"),
            "first_failed_key",
            "longest",
        )
    )


def raw_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each key, length and JSON constraint of the raw tables."""
    return audit_constraints(Warehouse.sandbox(spark, data_dir))
