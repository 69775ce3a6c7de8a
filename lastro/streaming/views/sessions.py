"""Materialized view that sessionizes each card's purchases with a 30-minute inactivity gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro import runtime
from lastro.functions import money
from lastro.functions.clock import to_micros, to_ticks
from lastro.lakehouse import Lakehouse
from lastro.layers import silver
from lastro.model import feeds
from lastro.model.labels import APPROVED
from lastro.operators.ordered import merge_intervals
from lastro.sources.table import TableLayout, CommitMetadata, Table
from lastro.streaming.views.base import MaterializedView

SESSION_GAP = timedelta(minutes=30)

_DAY = timedelta(days=1)
_SESSION_KEY = ["id_cartao", "session_start"]
# Metadata key for the maximum number of day boundaries that any session has crossed so far.
_MAX_DURATION_KEY = "longest"


class CardSessions(MaterializedView):
    """Shopping sessions per card, partitioned by session end date.

    Each new purchase is treated as a single-event session and merged with the card's existing
    sessions. A batch reads the partitions near its purchase dates, and rewrites those in which a
    session for one of its cards may have changed.
    """

    name = "card_sessions"
    layout = TableLayout(
        {
            "id_cartao": "string",
            "session_start": "timestamp_ntz",
            "session_end": "timestamp_ntz",
            "n_transacoes": "bigint",
            "valor_approved": money.TOTAL_TYPE,
            "day": "bigint",
        },
        partition_by="day",
    )

    def fold(
        self, lake: Lakehouse, target: Table, new_df: DataFrame, marks: CommitMetadata
    ) -> Table:
        new_sessions_df = silver.filter_by_feed(new_df, feeds.PURCHASES).selectExpr(
            "id_cartao",
            "timestamp_transacao AS session_start",
            "timestamp_transacao AS session_end",
            "1L AS n_transacoes",
            f"if(status = {APPROVED}, valor_total_transacao, 0) AS valor_approved",
        )
        with runtime.temporary_scratch(lake.spark) as scratch_dir:
            card_days_df, (days,) = runtime.materialize_and_measure(
                new_sessions_df.select(
                    "id_cartao", _explode_session_days(SESSION_GAP)
                ).distinct(),
                F.collect_set("day"),
                within=scratch_dir,
            )
            if not days:
                return target.mark(marks)
            max_span_days = target.marks.get(_MAX_DURATION_KEY, 0)
            end_days = [int(value) for value in target.partition_values]
            candidate_days = [
                end
                for end in end_days
                if any(day <= end <= day + max_span_days for day in days)
            ]
            overlapping_df = _filter_overlapping_sessions(
                target.partitions(candidate_days), card_days_df
            )
            merged_df = merge_intervals(
                overlapping_df.unionByName(new_sessions_df),
                key="id_cartao",
                start="session_start",
                end="session_end",
                gap=SESSION_GAP,
                sums=["n_transacoes", "valor_approved"],
            )
            changes_df, (affected_days, batch_max_span_days) = (
                runtime.materialize_and_measure(
                    merged_df.selectExpr("*", "true AS is_new").union(
                        overlapping_df.selectExpr("*", "false")
                    ),
                    F.collect_set(to_ticks("session_end", _DAY)),
                    F.max(
                        to_ticks("session_end", _DAY) - to_ticks("session_start", _DAY)
                    ),
                    within=scratch_dir,
                )
            )
            unchanged_df = (
                target.partitions(affected_days)
                .join(changes_df, _SESSION_KEY, "left_anti")
                .drop("day")
            )
            sessions_df = unchanged_df.unionByName(
                changes_df.where("is_new").drop("is_new")
            )
            output_df = sessions_df.withColumn("day", to_ticks("session_end", _DAY))
            marks = {
                **marks,
                _MAX_DURATION_KEY: max(max_span_days, batch_max_span_days),
            }
            return target.replace_partitions(affected_days, output_df, marks)


def _explode_session_days(margin: timedelta = timedelta()) -> Column:
    """Explode a session, padded by ``margin`` at both ends, into one row per ``day`` it spans."""
    start_micros = to_ticks("session_start") - to_micros(margin)
    end_micros = to_ticks("session_end") + to_micros(margin)
    day_bounds = (
        F.call_function("div", bound, F.lit(to_micros(_DAY)))
        for bound in (start_micros, end_micros)
    )
    return F.explode(F.sequence(*day_bounds)).alias("day")


def _filter_overlapping_sessions(
    sessions_df: DataFrame, card_days_df: DataFrame
) -> DataFrame:
    """Return the sessions that overlap a day listed for their card in ``card_days_df``."""
    session_days_df = sessions_df.drop("day").select("*", _explode_session_days())
    return (
        session_days_df.join(card_days_df, ["id_cartao", "day"], "left_semi")
        .drop("day")
        .distinct()
    )
