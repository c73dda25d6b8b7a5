"""Declarative data-quality checks. All checks of a suite are evaluated in one scan of the table."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from tillvoice.functions.sentiment import LABELS
from tillvoice.operators.shaping import union_all

# More aggregates than this in one scan make Spark's generated code too large to compile well.
RULES_PER_SCAN = 64


@dataclass(frozen=True)
class Check:
    """A single-column validation rule: ``exists``, ``not_null``, ``between`` or ``in_set``.

    Bounds are inclusive, and None means unbounded. ``between`` and ``in_set`` ignore nulls.
    """

    rule: str
    column: str | None
    min_value: float | None = None
    max_value: float | None = None
    values: Sequence[str] = ()
    severity: str = "critical"

    def violation(self, schema: StructType) -> Column | None:
        """Return a predicate matching failing rows, or None if the check does not apply to this schema."""
        if self.column not in schema.names:
            return None
        value = F.col(f"`{self.column}`")
        data_type = schema[self.column].dataType
        if self.rule == "exists":
            return F.lit(False)
        if self.rule == "not_null":
            return value.isNull()
        if self.rule == "between" and isinstance(data_type, NumericType):
            return (value < self.min_value) | (value > self.max_value)
        if self.rule == "in_set" and isinstance(data_type, StringType):
            return value.isNotNull() & ~value.isin(*self.values)
        return None

    def unexpected_count(self, schema: StructType) -> Column:
        """Return an aggregate that counts failing rows, or a null literal if the check does not apply."""
        violation = self.violation(schema)
        return F.lit(None).cast("long") if violation is None else F.count_if(violation)


@dataclass(frozen=True)
class Suite:
    """A named list of checks. It succeeds if no row fails any of them."""

    name: str
    checks: Sequence[Check]


SALES_SUITE = Suite(
    "sales_suite",
    (
        Check("exists", "sale_date"),
        Check("not_null", "sale_date"),
        Check("between", "quantity", min_value=1),
        Check("between", "total_amount", min_value=0),
    ),
)
FEEDBACK_SUITE = Suite(
    "feedback_suite",
    (
        Check("exists", "campaign_id"),
        Check("not_null", "campaign_id"),
        Check("in_set", "sentiment_label", values=LABELS),
    ),
)
STANDARD_SUITES = {"sales_curated": SALES_SUITE, "feedback_curated": FEEDBACK_SUITE}


def validate(
    df: DataFrame, suite: Suite, batch_id: Column | str = "batch"
) -> DataFrame:
    """Return one result row per check. If ``batch_id`` is a Column, group by it and validate each batch separately."""
    metrics = F.array(
        *(_build_check_result(check, df.schema) for check in suite.checks)
    ).alias("checks")
    if isinstance(batch_id, str):
        batches = df.agg(F.count("*").alias("row_count"), metrics).withColumn(
            "batch_id", F.lit(batch_id)
        )
    else:
        batches = df.groupBy(batch_id.alias("batch_id")).agg(
            F.count("*").alias("row_count"), metrics
        )

    all_passed = F.forall("checks", lambda check: check["unexpected"].eqNullSafe(0))
    results = batches.select(
        "batch_id", "row_count", all_passed.alias("suite_success"), F.inline("checks")
    )
    is_row_level = F.col("rule") != "exists"
    return results.select(
        F.lit(suite.name).alias("suite"),
        "rule",
        "column_name",
        "severity",
        F.when(is_row_level, F.col("row_count")).alias("element_count"),
        F.when(is_row_level, F.col("unexpected")).alias("unexpected_count"),
        F.when(is_row_level, F.try_divide(100.0 * F.col("unexpected"), "judged")).alias(
            "unexpected_percent"
        ),
        F.col("unexpected").eqNullSafe(0).alias("success"),
        "suite_success",
        "batch_id",
    )


def find_failed_rows(df: DataFrame, suite: Suite, key_col: str = "id") -> DataFrame:
    """Return one row per input row and failed check, with the offending value cast to a string."""
    check_results = [
        F.struct(
            violation.alias("failed"),
            F.lit(check.column).alias("column_name"),
            F.lit(check.rule).alias("rule"),
            F.col(check.column).cast("string").alias("bad_value"),
        )
        for check in suite.checks
        if (violation := check.violation(df.schema)) is not None
    ]
    if not check_results:
        raise ValueError(
            f"no check of {suite.name} applies to the columns {df.columns}"
        )
    any_failed = F.greatest(
        F.lit(False), *(result["failed"] for result in check_results)
    )
    failures = (
        df.filter(any_failed)
        .select(key_col, F.inline(F.array(*check_results)))
        .filter("failed")
    )
    return failures.select(
        F.lit(suite.name).alias("suite"), "column_name", key_col, "rule", "bad_value"
    )


def validate_rule_table(rules: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate suites stored as ``schemas.QUALITY_RULES`` rows. A rule that cannot be applied fails with a null count.

    Rules are treated as configuration and compiled into aggregates, so the tables are scanned but never shuffled.
    """
    counts = [rules.filter(~F.col("table_name").isin(*tables)).select("rule_id")]
    for table_name, df in tables.items():
        for rule_batch in _batch_rules(rules.filter(F.col("table_name") == table_name)):
            metrics = [
                F.struct(
                    F.lit(rule.rule_id).cast("long").alias("rule_id"),
                    _rule_to_check(rule)
                    .unexpected_count(df.schema)
                    .alias("unexpected_count"),
                )
                for rule in rule_batch
            ]
            counts.append(
                df.agg(F.array(*metrics).alias("rules")).select(F.inline("rules"))
            )

    counts[0] = counts[0].withColumn("unexpected_count", F.lit(None).cast("long"))
    success = F.col("unexpected_count").eqNullSafe(0)
    return rules.join(union_all(counts), "rule_id", "left").select(
        "rule_id",
        "suite",
        "unexpected_count",
        success.alias("success"),
        F.bool_and(success).over(Window.partitionBy("suite")).alias("suite_success"),
    )


def _build_check_result(check: Check, schema: StructType) -> Column:
    skips_nulls = check.rule in ("between", "in_set") and check.column in schema.names
    return F.struct(
        F.lit(check.rule).alias("rule"),
        F.lit(check.column).cast("string").alias("column_name"),
        F.lit(check.severity).alias("severity"),
        check.unexpected_count(schema).alias("unexpected"),
        F.count(f"`{check.column}`" if skips_nulls else "*").alias("judged"),
    )


def _batch_rules(rules: DataFrame) -> Iterator[list[Row]]:
    rule_iter = rules.toLocalIterator()
    while rule_batch := list(islice(rule_iter, RULES_PER_SCAN)):
        yield rule_batch


def _rule_to_check(rule: Row) -> Check:
    params = rule.kwargs
    if params is None:
        return Check(rule.rule_type, None)
    values = [value for value in params.value_set or () if value is not None]
    return Check(
        rule.rule_type, params.column_name, params.min_value, params.max_value, values
    )
