"""Feed delivery checks for late-arriving, duplicate, conflicting and missing data."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastro import runtime
from lastro.functions import money
from lastro.functions.clock import to_micros, to_ticks
from lastro.layers.bronze import LOADED_AT
from lastro.layers.parties import payments
from lastro.layers.silver import ARRIVAL_ORDER, filter_approved
from lastro.model import feeds
from lastro.model.feeds import Feed
from lastro.operators.joins import lookup_join
from lastro.operators.ordered import find_sequence_gaps
from lastro.operators.versions import get_ranking_columns
from lastro.sources import frames, landing


def summarize_arrival_delays(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions by day, channel and ingestion lag, with the cumulative share arrived."""
    day_channel_window = Window.partitionBy("data", "canal")
    transaction_count = F.sum("n_transacoes")
    return (
        payments(transactions)
        .groupBy(
            "data",
            "canal",
            F.expr("datediff(date(timestamp_ingestao), data) AS lag_days"),
        )
        .agg(
            F.count("*").alias("n_transacoes"),
            money.total("valor").alias("valor_total"),
        )
        .withColumn(
            "share_arrived",
            transaction_count.over(day_channel_window.orderBy("lag_days"))
            / transaction_count.over(day_channel_window),
        )
    )


def _get_first_and_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the first (``stored``) and ``latest`` version of each transaction."""
    version_struct = F.struct(
        *get_ranking_columns(versions, ["id_transacao"], ARRIVAL_ORDER)
    )
    return versions.groupBy("id_transacao").agg(
        F.count("*").alias("n_versions"),
        F.min(version_struct).alias("stored"),
        F.max(version_struct).alias("latest"),
    )


def find_conflicting_resends(versions: DataFrame) -> DataFrame:
    """Find transactions whose latest valid version differs from the stored one in status or amount."""
    return (
        _get_first_and_latest_versions(versions)
        .selectExpr(
            "id_transacao",
            "n_versions",
            "stored.status AS stored_status",
            "stored.valor_total_transacao AS stored_valor",
            "latest.status AS latest_status",
            "latest.valor_total_transacao AS latest_valor",
            "latest.timestamp_ingestao AS latest_ingestao",
        )
        .where("stored_status <> latest_status OR stored_valor <> latest_valor")
    )


def compute_restated_totals(versions: DataFrame) -> DataFrame:
    """Compare approved volume per day and channel between the stored and latest versions."""
    unpivoted_versions = _get_first_and_latest_versions(versions).unpivot(
        [], ["stored", "latest"], "basis", "version"
    )
    return (
        filter_approved(payments(unpivoted_versions.select("basis", "version.*")))
        .groupBy("data", "canal")
        .agg(
            F.expr("count_if(basis = 'stored') AS n_stored"),
            F.expr("count_if(basis = 'latest') AS n_latest"),
            money.sum_if("basis = 'stored'", "valor").alias("valor_stored"),
            money.sum_if("basis = 'latest'", "valor").alias("valor_latest"),
        )
        .withColumn(
            "valor_difference",
            F.expr("valor_latest - valor_stored").cast(money.TOTAL_TYPE),
        )
    )


def find_duplicate_files(file_rows: DataFrame) -> DataFrame:
    """Find pending files with the same content as an earlier file (``original``) of the same feed.

    Content hashes are shuffled instead of file contents, and each duplicate is joined only to the
    earliest file with its hash.
    """
    digests = runtime.materialize(
        landing.filter_loadable_files(file_rows, *feeds.ALL_FEEDS).selectExpr(
            "* EXCEPT (conteudo)",
            "sha2(conteudo, 256) AS digest",
            "bigint(octet_length(conteudo)) AS n_bytes",
        )
    )
    earliest_file = F.expr(
        "min(struct(recebido_em, nome_arquivo)).nome_arquivo AS original"
    )
    content_key = ["entidade", "digest"]
    return (
        lookup_join(
            digests, digests.groupBy(content_key).agg(earliest_file), content_key
        )
        .where("nome_arquivo <> original")
        .select("entidade", "nome_arquivo", "recebido_em", "n_bytes", "original")
    )


def find_delivery_gaps(
    history: Mapping[Feed, DataFrame], tolerance: float = 1.5
) -> DataFrame:
    """Find intervals between a feed's loads that exceed ``tolerance`` times its median interval.

    The input is deduplicated to one row per load before the window functions run.
    """
    loads = frames.union_by_name(
        df.selectExpr(f"'{feed.name}' AS entidade", f"{LOADED_AT} AS next_load")
        for feed, df in history.items()
    ).distinct()
    feed_window = Window.partitionBy("entidade")
    gap_minutes = (to_ticks("next_load") - to_ticks("last_load")) / to_micros(
        timedelta(minutes=1)
    )
    return (
        loads.withColumn(
            "last_load", F.lag("next_load").over(feed_window.orderBy("next_load"))
        )
        .select(
            "entidade", "last_load", "next_load", gap_minutes.alias("silent_minutes")
        )
        .withColumn("usual_minutes", F.median("silent_minutes").over(feed_window))
        .where(F.col("silent_minutes") > F.col("usual_minutes") * tolerance)
    )


def find_id_gaps(history: Mapping[Feed, DataFrame]) -> DataFrame:
    """Find gaps in each transaction feed's daily ID sequence, across all bronze rows, valid or not."""

    def parse_id_counters(feed: Feed, df: DataFrame) -> DataFrame:
        day_start_pos = len(feed.id_prefix) + 1
        return df.where(
            rf"{feed.key} RLIKE r'^{feed.id_prefix}\d{{8}}\d{{6,18}}\z'"
        ).selectExpr(
            f"'{feed.name}' AS entidade",
            f"substr({feed.key}, {day_start_pos}, 8) AS id_day",
            f"try_cast(substr({feed.key}, {day_start_pos + 8}) AS bigint) AS counter",
        )

    id_counters = frames.union_by_name(
        parse_id_counters(feed, df) for feed, df in history.items()
    )
    return find_sequence_gaps(id_counters, ["entidade", "id_day"], "counter")
