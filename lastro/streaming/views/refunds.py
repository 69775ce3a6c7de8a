"""Materialized views that match PIX refunds to their candidate original transfers."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro import runtime
from lastro.functions import money
from lastro.functions.clock import to_micros, to_ticks
from lastro.lakehouse import Lakehouse
from lastro.layers import silver
from lastro.layers.parties import payments
from lastro.model import feeds
from lastro.model.labels import REFUND_DESCRIPTION
from lastro.operators.joins import tiled_join
from lastro.sources import frames
from lastro.sources.table import TableLayout, CommitMetadata, Table
from lastro.streaming.views.base import SOURCE_VERSION_KEY, MaterializedView

REFUND_WINDOW = timedelta(hours=168)


class ApprovedTransfers(MaterializedView):
    """A narrow projection of approved transfers, partitioned by event time.

    Silver is partitioned by processing date, which can differ from the event date, so a refund's
    candidate transfers could be in any silver partition.
    """

    name = "approved_transfers"
    layout = TableLayout(
        {
            "id_transacao": "string",
            "id_conta_origem": "string",
            "id_conta_destino": "string",
            "valor": money.AMOUNT_TYPE,
            "tick": "bigint",
            "is_refund": "boolean",
            "period": "bigint",
        },
        partition_by="period",
    )

    def fold(
        self, lake: Lakehouse, target: Table, new_df: DataFrame, marks: CommitMetadata
    ) -> Table:
        transfers_df = payments(
            silver.filter_approved(silver.filter_by_feed(new_df, feeds.TRANSFERS))
        )
        derived_cols = {
            "tick": to_ticks("timestamp_transacao"),
            "is_refund": F.col("descricao_pix").eqNullSafe(REFUND_DESCRIPTION),
            "period": to_ticks("timestamp_transacao", REFUND_WINDOW),
        }
        return target.append(transfers_df.withColumns(derived_cols), marks)


class RefundPairs(MaterializedView):
    """Refund and transfer pairs, appended once both sides have arrived.

    Each batch reads only the periods of its new transfers and the adjacent periods.
    """

    name = "refund_pairs"
    layout = TableLayout(
        {
            "refund_id": "string",
            "original_id": "string",
            "valor": money.AMOUNT_TYPE,
            "gap_micros": "bigint",
        }
    )
    transfers = ApprovedTransfers()

    def source(self, lake: Lakehouse) -> Table:
        return self.transfers.update(lake)

    def fold(
        self, lake: Lakehouse, target: Table, new_df: DataFrame, marks: CommitMetadata
    ) -> Table:
        periods = [row.period for row in new_df.select("period").distinct().collect()]
        candidate_periods = {
            period + offset for period in periods for offset in (-1, 0, 1)
        }
        previous_snapshot = self.transfers.stored(lake).at(
            target.marks.get(SOURCE_VERSION_KEY, 0)
        )
        existing_df = previous_snapshot.partitions(candidate_periods)
        with runtime.temporary_scratch(lake.spark) as scratch_dir:
            join_inputs = (
                (new_df, existing_df.unionByName(new_df)),
                (existing_df, new_df),
            )
            return target.append(
                frames.union_by_name(
                    _match_refunds(*pair, scratch_dir) for pair in join_inputs
                ),
                marks,
            )


def _match_refunds(
    later_df: DataFrame, earlier_df: DataFrame, scratch_dir: str
) -> DataFrame:
    """Match refunds in ``later_df`` to transfers in ``earlier_df`` within the refund window.

    A matching transfer precedes the refund and has the same amount and the opposite direction.
    The period is part of the join key, so a refund only joins to its own and the previous period.
    """
    refunds_df = later_df.where("is_refund").selectExpr(
        "id_transacao AS refund_id",
        "id_conta_destino AS id_conta_origem",
        "id_conta_origem AS id_conta_destino",
        "valor",
        "tick AS refunded",
        "explode(array(period - 1, period)) AS period",
    )
    join_keys = ["id_conta_origem", "id_conta_destino", "valor", "period"]
    return (
        tiled_join(refunds_df, earlier_df, join_keys, scratch_dir)
        .withColumnRenamed("id_transacao", "original_id")
        .selectExpr(
            "refund_id", "original_id", "valor", "refunded - tick AS gap_micros"
        )
        .where(f"gap_micros BETWEEN 1 AND {to_micros(REFUND_WINDOW)}")
    )
