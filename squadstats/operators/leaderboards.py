"""Per-team leaderboards, first-row picks and totals, computed in two passes.

A leaderboard's value is the text of the first row holding the greatest parsed
value, and it lists every row whose text equals that value. Both parts are
computed without gathering a team's rows into one task:

1. ``team_leaders``: one aggregation per team (partial aggregates per input
   split, then a shuffle of one small row per team and split) finds each
   leader text with ``min_by`` over an ordering key, alongside any other
   per-team aggregate (total, first sponsor, first keeper).
2. ``with_leader_lists``: a second scan joins the rows to the broadcast leader
   texts, keeps only rows that match a leader text, and collects those rows in
   row order. Only matching rows are shuffled.

Rows are identified by an order column (``ORDER``): the lowest value is the
"first" row. Any orderable type works, such as a row number or a struct of file
name and line number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squadstats.functions.numbers import best_first_key, float_core, int_value, parsed_value
from squadstats.operators.checks import guard
from squadstats.operators.small_tables import checked_broadcast
from squadstats.operators.typed import player_summary_col
from squadstats.schemas import KEEPER_FIELDS, MISSING_MARKER, Metric

ORDER = "_ord"


def lead_col(metric: Metric) -> str:
    return f"_lead_{metric.record}"


def list_col(metric: Metric) -> str:
    return f"_list_{metric.record}"


def with_order(df: DataFrame, order: str | Sequence[str]) -> DataFrame:
    """Adds ``ORDER`` from one column or a struct of several (compared in turn)."""
    if isinstance(order, str):
        return df.withColumn(ORDER, F.col(order))
    return df.withColumn(ORDER, F.struct(*[F.col(c) for c in order]))


def leader_text(metric: Metric) -> Column:
    """Aggregate: text of the first row holding the metric's greatest value."""
    key = best_first_key(metric.source, metric.kind, ORDER)
    return F.min_by(F.col(metric.source), key).alias(lead_col(metric))


def total_goals_agg() -> Column:
    """Aggregate: sum of the goal counts that are whole numbers, 64-bit."""
    return F.coalesce(F.sum(int_value("goalsScored").cast("long")), F.lit(0).cast("long")).alias(
        "_total_goals"
    )


def first_sponsor_agg() -> Column:
    return F.min_by(F.col("nationalTeamKitSponsor"), F.col(ORDER)).alias("_sponsor")


def first_keeper_agg() -> Column:
    """Aggregate: the first row whose save percentage is not the missing marker.
    Rows with a null ordering key are skipped by ``min_by``."""
    keeper = F.struct(*[F.col(f) for f in KEEPER_FIELDS])
    has_save = F.col("savePercentage") != MISSING_MARKER
    return F.min_by(keeper, F.when(has_save, F.col(ORDER))).alias("_keeper")


def team_leaders(
    rows: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[Metric],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per key: each metric's leader text plus ``extra_aggs``."""
    aggs = [leader_text(m) for m in metrics] + list(extra_aggs)
    return rows.groupBy(*keys).agg(*aggs)


def with_leader_lists(
    rows: DataFrame,
    leaders: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[Metric],
) -> DataFrame:
    """``leaders`` plus, per metric, the sorted list of ``(ORDER, summary)`` of the
    rows whose metric text equals the leader text.

    Every key of ``leaders`` appears once in the result, also when no row
    matches. Goals and assists list nobody when the leader text is "0".
    """
    keys = list(keys)
    small = checked_broadcast(leaders)
    lead_only = small.select(*keys, *[lead_col(m) for m in metrics])
    item = F.struct(F.col(ORDER).alias("o"), player_summary_col().alias("p"))

    def hit(m: Metric) -> Column:
        same = F.col(m.source) == F.col(lead_col(m))
        if m.zero_lists_nobody:
            same = same & (F.col(lead_col(m)) != "0")
        return same

    any_hit = F.lit(False)
    for m in metrics:
        any_hit = any_hit | hit(m)

    matched = (
        rows.join(lead_only, keys)
        .filter(any_hit)
        .select(*keys, *[F.when(hit(m), item).alias(list_col(m)) for m in metrics])
    )
    per_team_cols = [c for c in small.columns if c not in keys]
    matched = matched.select(
        *keys,
        *[F.lit(None).cast(small.schema[c].dataType).alias(c) for c in per_team_cols],
        *[list_col(m) for m in metrics],
    )
    # One marker row per key carries the per-key columns, so keys without any
    # matching row still appear.
    markers = small.select(
        *keys,
        *per_team_cols,
        *[F.lit(None).cast(matched.schema[list_col(m)].dataType).alias(list_col(m)) for m in metrics],
    )
    grouped = matched.unionByName(markers).groupBy(*keys).agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in per_team_cols],
        *[F.array_sort(F.collect_list(list_col(m))).alias(list_col(m)) for m in metrics],
    )
    return grouped


def players_of(metric: Metric) -> Column:
    """The collected list as player summaries, in row order."""
    return F.transform(F.col(list_col(metric)), lambda x: x["p"])


def no_value_message(metric: Metric, team: Column) -> Column:
    return F.concat(
        F.lit(f"No parseable {metric.source} value for team "), team
    )


def leaderboard_struct(metric: Metric) -> Column:
    """The team record's leaderboard: ``struct<players, VALUE>``."""
    return F.struct(players_of(metric).alias("players"), F.col(lead_col(metric)).alias(metric.value))


INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def missing_parts(
    team: Column, metrics: Sequence[Metric] = (), keeper: bool = False, total: bool = False
) -> list[tuple[Column, Column]]:
    """What makes a team's record impossible: ``(condition, message)`` for each part asked for."""
    found = [(F.col(lead_col(m)).isNull(), no_value_message(m, team)) for m in metrics]
    if keeper:
        found.append((F.col("_keeper").isNull(), F.concat(F.lit("No goalkeeper with a save percentage for team "), team)))
    if total:
        out_of_range = ~F.col("_total_goals").between(INT32_MIN, INT32_MAX)
        found.append((out_of_range, F.concat(F.lit("Total goals out of 32-bit range for team "), team)))
    return found


def complete(groups: DataFrame, parts: list[tuple[Column, Column]]) -> DataFrame:
    """``groups`` unchanged; fails where a part is missing.

    The checks are a filter, so they hold whichever columns are read later.
    """
    for missing, message in parts:
        groups = groups.filter(guard(missing, message))
    return groups


def total_goals_value() -> Column:
    """The 64-bit goal sum as a 32-bit integer, null outside that range."""
    return F.col("_total_goals").try_cast("int")


def _negative_zero(metric: Metric) -> Column:
    v = parsed_value(metric.source, metric.kind)
    return (v == F.lit(0.0)) & float_core(metric.source).startswith("-")


def best_col(metric: Metric) -> str:
    return f"_best_{metric.record}"


def _first_zero_col(metric: Metric) -> str:
    return f"_zero_ord_{metric.record}"


def _positive_zero_col(metric: Metric) -> str:
    return f"_pos0_{metric.record}"


def best_values(rows: DataFrame, keys: Sequence[str], metrics: Sequence[Metric]) -> DataFrame:
    """Pass one of the team record: per key, each metric's greatest value, the
    goal total, and the order values of the first row and the first keeper row.

    Only fixed-width aggregates (max, min, sum) are used, so this is a
    code-generated hash aggregate with partial aggregation per input split. If
    rows are ordered by several columns, such as file and line, the least value
    of the last one is found for each of the others first.
    """
    order = rows.schema[ORDER].dataType
    if isinstance(order, T.StructType):
        return _best_values_by_parts(rows, keys, metrics, order)
    return rows.groupBy(*keys).agg(*_best_value_aggs(metrics))


def _parts(order: Column, kind: T.DataType) -> list[Column]:
    """The plain columns of a nested order value, in the order they are compared."""
    if not isinstance(kind, T.StructType):
        return [order]
    return [part for f in kind.fields for part in _parts(order[f.name], f.dataType)]


def _from_parts(parts: list[Column], kind: T.DataType) -> Column:
    """The order value that ``_parts`` took apart; uses up ``parts``."""
    if not isinstance(kind, T.StructType):
        return parts.pop(0)
    return F.struct(*[_from_parts(parts, f.dataType).alias(f.name) for f in kind.fields])


def _best_values_by_parts(
    rows: DataFrame, keys: Sequence[str], metrics: Sequence[Metric], order: T.StructType
) -> DataFrame:
    *leading, last = _parts(F.col(ORDER), order)
    names = [f"_part_{i}" for i in range(len(leading))]
    # A null comes first in its group, so rows without a last part are a group of their own.
    parted = rows.select(
        *[c for c in rows.columns if c != ORDER],
        *[part.alias(name) for part, name in zip(leading, names)],
        last.isNull().alias("_no_last"),
        F.coalesce(last, F.lit(0)).alias(ORDER),
    )
    some = parted.groupBy(*keys, *names, "_no_last").agg(*_best_value_aggs(metrics))

    def merged(name: str) -> Column:
        if name == "_total_goals":
            return F.sum(name).alias(name)
        if not name.endswith("_ord") and not name.startswith("_zero_ord_"):
            return F.max(name).alias(name)
        value = _from_parts([*[F.col(n) for n in names], F.when(~F.col("_no_last"), F.col(name))], order)
        return F.min(F.when(F.col(name).isNotNull(), value)).alias(name)

    return some.groupBy(*keys).agg(*[merged(c) for c in some.columns if c not in {*keys, *names, "_no_last"}])


def _best_value_aggs(metrics: Sequence[Metric]) -> list[Column]:
    aggs: list[Column] = []
    for m in metrics:
        v = parsed_value(m.source, m.kind)
        aggs.append(F.max(v).alias(best_col(m)))
        if m.kind == "float":
            # 0.0 ranks above -0.0: note whether any zero is positive.
            aggs.append(F.max(F.when(v == F.lit(0.0), ~_negative_zero(m))).alias(_positive_zero_col(m)))
        if m.zero_lists_nobody:
            aggs.append(F.min(F.when(F.col(m.source) == "0", F.col(ORDER))).alias(_first_zero_col(m)))
    aggs.append(total_goals_agg())
    aggs.append(F.min(ORDER).alias("_first_ord"))
    aggs.append(F.min(F.when(F.col("savePercentage") != MISSING_MARKER, F.col(ORDER))).alias("_keeper_ord"))
    return aggs


def _holds_best(metric: Metric) -> Column:
    v = parsed_value(metric.source, metric.kind)
    best = F.col(best_col(metric))
    same = v == best
    if metric.kind == "float":
        positive_zero = F.coalesce(F.col(_positive_zero_col(metric)), F.lit(False))
        same = same & ((best != F.lit(0.0)) | (_negative_zero(metric) != positive_zero))
    if metric.zero_lists_nobody:
        # "0" is never listed; its first row alone can give the leader text.
        same = same & ((F.col(metric.source) != "0") | (F.col(ORDER) == F.col(_first_zero_col(metric))))
    return same


def _first() -> Column:
    return F.col(ORDER) == F.col("_first_ord")


def _first_keeper() -> Column:
    return F.col(ORDER) == F.col("_keeper_ord")


def _deciding(rows: DataFrame, keys: Sequence[str], metrics: Sequence[Metric], best: DataFrame) -> DataFrame:
    """``rows`` that a team record depends on, with the columns of ``best`` but the total."""
    joined = rows.join(best.drop("_total_goals"), list(keys))
    keep = _first() | _first_keeper()
    for m in metrics:
        keep = keep | _holds_best(m)
    return joined.filter(keep)


def deciding_rows(rows: DataFrame, keys: Sequence[str], metrics: Sequence[Metric]) -> tuple[DataFrame, DataFrame]:
    """The rows that decide each key's record, and ``_total_goals`` of all its rows.

    They are the first row, the first with a save percentage, and those that hold
    a metric's greatest value. Together with rows that come later they give the
    same record as all rows would, apart from the total.
    """
    best = checked_broadcast(best_values(rows, keys, metrics))
    return _deciding(rows, keys, metrics, best).select(*rows.columns), best.select(*keys, "_total_goals")


def team_record_groups(rows: DataFrame, keys: Sequence[str], metrics: Sequence[Metric]) -> DataFrame:
    """Per key: ``_lead_*`` and ``_list_*`` for each metric (as
    ``with_leader_lists`` gives them), ``_total_goals``, ``_sponsor`` (first row)
    and ``_keeper`` (first row with a save percentage).

    Pass two joins the rows to the broadcast best values and keeps only rows
    that hold a best value or are a first row; per metric it collects the rows
    holding the best value in row order. The first of them gives the leader
    text, and the list is those whose text equals it.
    """
    keys = list(keys)
    small = checked_broadcast(best_values(rows, keys, metrics))
    is_first, is_keeper = _first(), _first_keeper()
    candidate = {
        m.record: F.when(
            _holds_best(m),
            F.struct(F.col(ORDER).alias("o"), F.col(m.source).alias("t"), player_summary_col().alias("p")),
        )
        for m in metrics
    }
    keeper = F.struct(*[F.col(f) for f in KEEPER_FIELDS])
    matched = _deciding(rows, keys, metrics, small).select(
        *keys,
        F.lit(None).cast("long").alias("_total_goals"),
        F.when(is_first, F.col("nationalTeamKitSponsor")).alias("_sponsor"),
        F.when(is_keeper, keeper).alias("_keeper"),
        *[candidate[m.record].alias(f"_cand_{m.record}") for m in metrics],
    )
    markers = small.select(
        *keys,
        "_total_goals",
        F.lit(None).cast("string").alias("_sponsor"),
        F.lit(None).cast(matched.schema["_keeper"].dataType).alias("_keeper"),
        *[
            F.lit(None).cast(matched.schema[f"_cand_{m.record}"].dataType).alias(f"_cand_{m.record}")
            for m in metrics
        ],
    )
    grouped = matched.unionByName(markers).groupBy(*keys).agg(
        F.first("_total_goals", ignorenulls=True).alias("_total_goals"),
        F.first("_sponsor", ignorenulls=True).alias("_sponsor"),
        F.first("_keeper", ignorenulls=True).alias("_keeper"),
        *[F.array_sort(F.collect_list(f"_cand_{m.record}")).alias(f"_cand_{m.record}") for m in metrics],
    )
    out: list[Column] = [F.col(k) for k in keys]
    out += [F.col("_total_goals"), F.col("_sponsor"), F.col("_keeper")]
    for m in metrics:
        cands = F.col(f"_cand_{m.record}")
        lead = F.get(cands, 0)["t"]
        listed = F.filter(cands, _spelled_like(lead, m.zero_lists_nobody))
        out.append(lead.alias(lead_col(m)))
        out.append(
            F.transform(listed, lambda x: F.struct(x["o"].alias("o"), x["p"].alias("p"))).alias(list_col(m))
        )
    return grouped.select(*out)


def _spelled_like(lead: Column, zero_lists_nobody: bool):
    """Array filter: candidates whose text equals the leader text (and, for
    goals and assists, none when that text is "0")."""
    if zero_lists_nobody:
        return lambda x: (x["t"] == lead) & (lead != F.lit("0"))
    return lambda x: x["t"] == lead
