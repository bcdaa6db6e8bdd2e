"""Validate analysts' draft SQL rules and measure the rows they match."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, get, posexplode, when

from spendlens.functions.columns import evaluate_once
from spendlens.functions.constants import constant_frame
from spendlens.functions.measures import (
    dollars,
    sum_amount_or_zero,
    zero_if_null,
    total,
)
from spendlens.functions.rules import Condition
from spendlens.operators.capture import in_set
from spendlens.scaling.joins import left_join_fill_zeros
from spendlens.session import bind_to_session, with_settings
from spendlens.sources.settings import collect_settings_rows

# Catalyst node names for expressions whose second argument is a pattern.
_PATTERN_EXPRESSIONS = ("RLike", "RegExp", "StringSplit", "Like")
# Catalyst node names for expressions that read other tables, call into the JVM or abort the scan.
_FORBIDDEN_EXPRESSIONS = (
    "ScalarSubquery",
    "Exists",
    "InSubquery",
    "CallMethodViaReflection",
    "RaiseError",
)

# Expressions retain the ANSI setting they were resolved with. With ANSI mode off, dividing by a
# zero amount yields null, so the rest of the condition can still determine the row's result.
_NON_ANSI_CONF = {"spark.sql.ansi.enabled": "false"}

_ALLOWED_COLUMNS_SQL = (
    "SELECT string(id) description, CAST(id AS decimal(18,2)) amount FROM range(1)"
)


@dataclass(frozen=True)
class Draft:
    """An analyst's raw SQL condition and its validation error, if any."""

    condition_id: int
    filter_id: str | None
    text: str | None
    problem: str | None


def load_drafts(sql_conditions: DataFrame) -> list[Draft]:
    """Load and validate the drafts in a ``sql_conditions`` table, oldest first."""
    rows = collect_settings_rows(
        sql_conditions.select("condition_id", "filter_id", "condition_text")
    )
    validation_df = with_settings(
        sql_conditions.sparkSession.sql(_ALLOWED_COLUMNS_SQL), _NON_ANSI_CONF
    )
    drafts = [
        Draft(*row, _get_validation_error(validation_df, row.condition_text))
        for row in rows
    ]
    return sorted(drafts, key=lambda draft: draft.condition_id)


def validate_condition(spark: SparkSession, text: str | None) -> str | None:
    """Return an error message, or None if ``text`` is a single predicate on description and amount."""
    return _get_validation_error(
        with_settings(spark.sql(_ALLOWED_COLUMNS_SQL), _NON_ANSI_CONF), text
    )


def require_valid_conditions(df: DataFrame, **conditions: Condition) -> None:
    """Raise ``ValueError`` listing each SQL string condition that is invalid for ``df``."""
    validation_df = with_settings(df, _NON_ANSI_CONF)
    sql_by_name = {
        name: text for name, text in conditions.items() if isinstance(text, str)
    }
    errors = [
        f"{name}: {error}"
        for name in sql_by_name
        if (error := _get_validation_error(validation_df, sql_by_name[name]))
    ]
    if errors:
        raise ValueError("invalid conditions; " + "; ".join(errors))


def filter_by_sql_condition(df: DataFrame, text: str) -> DataFrame:
    """Filter by a SQL condition, dropping rows on which it raises an error."""
    spark = df.sparkSession
    return bind_to_session(
        spark, with_settings(df, _NON_ANSI_CONF).where(_try_expr(spark, text))
    )


def measure_drafts(prepared: DataFrame, drafts: Sequence[Draft]) -> DataFrame:
    """Count the rows where each draft is true, false and null. Invalid drafts get null counts."""
    valid_drafts = [draft for draft in drafts if draft.problem is None]
    outcome = col("outcome")
    metrics = (
        _aggregate_outcomes(prepared, valid_drafts)
        .select("rows", "dollars", posexplode("outcomes").alias("slot", "outcome"))
        .groupBy("slot")
        .agg(
            total("rows", where=outcome).alias("taken"),
            total("rows", where=~outcome).alias("rejected"),
            total("rows", where=outcome.isNull()).alias("undecided"),
            dollars("dollars", where=outcome).alias("taken_dollars"),
        )
    )
    index_by_draft = {draft: index for index, draft in enumerate(valid_drafts)}
    drafts_df = constant_frame(
        prepared.sparkSession,
        (
            [draft.condition_id, draft in index_by_draft, index_by_draft.get(draft)]
            for draft in drafts
        ),
        "condition_id bigint, valid boolean, slot int",
    )
    count_cols = ("taken", "rejected", "undecided")
    return drafts_df.join(metrics, "slot", "left").select(
        "condition_id",
        "valid",
        *(when(col("valid"), zero_if_null(name)).alias(name) for name in count_cols),
        "taken_dollars",
    )


def compare_drafts(prepared: DataFrame, drafts: Sequence[Draft]) -> DataFrame:
    """Compute each valid draft's additions and removals against its filter's previous valid draft."""
    valid_drafts = [
        draft
        for draft in drafts
        if draft.problem is None and draft.filter_id is not None
    ]
    valid_drafts.sort(key=lambda draft: (draft.filter_id, draft.condition_id))
    draft_pairs = constant_frame(
        prepared.sparkSession,
        (
            [new.condition_id, old.condition_id, new.filter_id, index]
            for index, (old, new) in enumerate(
                zip(valid_drafts, valid_drafts[1:]), start=1
            )
            if old.filter_id == new.filter_id
        ),
        "condition_id bigint, previous_id bigint, filter_id string, slot int",
    )
    metrics = (
        _aggregate_outcomes(prepared, valid_drafts)
        .select("*", posexplode("outcomes").alias("slot", "new_rule"))
        .withColumn("old_rule", get("outcomes", col("slot") - 1))
        .groupBy("slot")
        .agg(
            total("rows", where=in_set("additions")).alias("additions"),
            total("rows", where=in_set("removals")).alias("removals"),
            sum_amount_or_zero("dollars", where=in_set("additions")).alias(
                "added_dollars"
            ),
            sum_amount_or_zero("dollars", where=in_set("removals")).alias(
                "removed_dollars"
            ),
        )
    )
    return left_join_fill_zeros(draft_pairs, metrics).drop("slot")


def _aggregate_outcomes(prepared: DataFrame, drafts: Sequence[Draft]) -> DataFrame:
    """Aggregate row counts and dollars per combination of draft outcomes in a single scan."""
    spark = prepared.sparkSession
    outcomes = array(*(_try_expr(spark, draft.text) for draft in drafts)).cast(
        "array<boolean>"
    )
    non_ansi_df = with_settings(prepared, _NON_ANSI_CONF)
    evaluated = bind_to_session(
        spark, non_ansi_df.withColumn("outcomes", evaluate_once(outcomes))
    )
    return evaluated.groupBy("outcomes").agg(
        count("*").alias("rows"), dollars().alias("dollars")
    )


def _try_expr(spark: SparkSession, text: str) -> Column:
    """Parse SQL into a column that evaluates to null on error, like Spark's ``try_`` functions."""
    parsed = spark._jsparkSession.sessionState().sqlParser().parseExpression(text)
    try_eval = getattr(spark._jvm, "org.apache.spark.sql.catalyst.expressions.TryEval")(
        parsed
    )
    return Column(
        getattr(spark._jvm, "org.apache.spark.sql.classic.ExpressionUtils").column(
            try_eval
        )
    )


def _get_validation_error(validation_df: DataFrame, text: str | None) -> str | None:
    if text is None or not text.strip():
        return "the text is empty"
    try:
        validation_df.where(text)
        # Without parentheses, a trailing token such as AND would be parsed as a column alias.
        filtered = validation_df.where(f"({text}\n)")
        for name, node in _walk_expressions(
            filtered._jdf.queryExecution().analyzed().condition()
        ):
            if name in _FORBIDDEN_EXPRESSIONS:
                return (
                    f"a condition may only test its own row, but this one uses {name}"
                )
            if name.startswith(_PATTERN_EXPRESSIONS) and node.children().size() > 1:
                _validate_pattern(validation_df.sparkSession, name, node)
        # Constant folding runs at planning time, where TryEval would not catch its errors.
        filtered._jdf.queryExecution().optimizedPlan()
    except (PySparkException, ValueError) as error:
        return str(error).strip().splitlines()[0]
    except Py4JJavaError as error:
        return error.java_exception.getMessage()
    return None


def _walk_expressions(node: JavaObject) -> Iterator[tuple[str, JavaObject]]:
    if node.nodeName() == "ILike":
        node = node.replacement()
    yield node.nodeName(), node
    children = node.children()
    for index in range(children.size()):
        yield from _walk_expressions(children.apply(index))


def _validate_pattern(spark: SparkSession, name: str, node: JavaObject) -> None:
    """Fail fast on errors that Spark would raise only once a row evaluates or matches the pattern."""
    pattern = _get_literal_argument(node, 1, "pattern")
    if pattern is None:
        return
    compile_regex = getattr(spark._jvm, "java.util.regex.Pattern").compile
    matcher = compile_regex(
        node.escape(pattern) if name == "Like" else pattern
    ).matcher("")
    if name.startswith("RegExpExtract"):
        group = _get_literal_argument(node, 2, "group number")
        if group is not None and not 0 <= int(group) <= matcher.groupCount():
            raise ValueError(f"the pattern {pattern!r} has no group {group}")
    elif name == "RegExpReplace":
        # The empty alternative always matches, forcing the replacement's group references to resolve.
        empty_matcher = compile_regex(f"|{pattern}").matcher("")
        empty_matcher.replaceFirst(_get_literal_argument(node, 2, "replacement") or "")


def _get_literal_argument(node: JavaObject, position: int, arg_name: str) -> str | None:
    argument = node.children().apply(position)
    if not argument.foldable():
        raise ValueError(
            f"a {arg_name} must be constant: one made from the row may be broken"
        )
    value = argument.eval(None)
    return None if value is None else str(value)
