"""Test data builders for valid records, bronze rows, landing files and exports.

All names, identity numbers and contact details here are fictional.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lastro.lakehouse import Lakehouse
from lastro.model import feeds
from lastro.model.feeds import Feed
from lastro.sources import export, frames, landing

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

VALID_RECORDS = {
    feeds.CUSTOMERS: {
        "id_cliente": "CLI000001",
        "nome": "Conceição Exemplo",
        "cpf": "000.111.222-33",
        "data_nascimento": "1990-05-17",
        "email": "conceicao@correio.example",
        "telefone": "+55 (11) 98765-4321",
        "cidade": "São Paulo",
        "estado": "SP",
        "cep": "01310-100",
        "data_cadastro": "2023-01-15",
        "score_credito": 700,
    },
    feeds.ACCOUNTS: {
        "id_conta": "CONTA0000001",
        "id_cliente": "CLI000001",
        "agencia": "0042",
        "numero_conta": "123456-7",
        "tipo_conta": "poupança",
        "saldo_inicial": 100.0,
        "limite_cheque_especial": 500,
        "data_abertura": "2023-01-16",
        "status": "ativa",
    },
    feeds.CARDS: {
        "id_cartao": "CARD0000001",
        "id_conta": "CONTA0000001",
        "bandeira": "Elo",
        "ultimos_4_digitos": "4321",
        "limite_total": 2000,
        "limite_disponivel": 1500.5,
        "data_expiracao": "02/2028",
        "status": "ativo",
        "modalidade": "crédito e débito",
        "data_emissao": "2023-02-01",
    },
    feeds.TRANSFERS: {
        "id_transacao": "PIX20240110000001",
        "id_conta_origem": "CONTA0000001",
        "id_conta_destino": "CONTA0000002",
        "valor": 25.0,
        "chave_pix_destino": "alguem@correio.example",
        "tipo_chave": "email",
        "descricao": None,
        "status": "aprovada",
        "timestamp": "2024-01-10T12:00:00",
        "data_processamento": "2024-01-10",
    },
    feeds.PURCHASES: {
        "id_transacao": "CARD20240110000001",
        "id_cartao": "CARD0000001",
        "valor_total": 100.0,
        "parcelas": 3,
        "valor_parcela": 33.33,
        "estabelecimento": "Armazém Exemplo Ltda.",
        "categoria": "supermercado",
        "cidade_estabelecimento": "Campinas",
        "estado_estabelecimento": "SP",
        "modalidade": "crédito",
        "status": "aprovada",
        "timestamp": "2024-01-10T12:30:00.250000",
        "data_processamento": "2024-01-10",
    },
}


def record(feed: Feed, **overrides) -> dict:
    """Build a valid feed record with field overrides. ``at`` sets a transaction's time fields."""
    if event_time := overrides.pop("at", None):
        time_fields = {
            "timestamp": event_time.isoformat(),
            "data_processamento": event_time.date().isoformat(),
        }
        overrides = {**time_fields, **overrides}
    return {**VALID_RECORDS[feed], **overrides}


def row(
    feed: Feed,
    ingested_at: datetime = datetime(2024, 1, 11),
    file: str = "a",
    **overrides,
) -> dict:
    """Build a bronze row: a valid feed record plus ingestion metadata."""
    return {
        **record(feed, **overrides),
        "filename": f"data/landing/{feed.name}/{file}.json",
        "timestamp_ingestao_bronze": ingested_at,
        "origem_arquivo": f"{feed.name}_bank_crm",
    }


def create_bronze_df(
    spark: SparkSession, feed: Feed, rows: Sequence[dict]
) -> DataFrame:
    """Create a DataFrame from rows using the feed's bronze schema."""
    columns = feed.bronze_columns
    return spark.createDataFrame(_to_arrow_table(rows, columns), frames.to_ddl(columns))


def load(lake: Lakehouse, feed: Feed, *rows: dict) -> None:
    """Append rows to the feed's bronze table as a single batch."""
    lake.bronze(feed).append(create_bronze_df(lake.spark, feed, rows))


def write_landing_file(
    lake: Lakehouse, feed: Feed, name: str, content: str | bytes | Sequence[dict]
) -> Path:
    """Write records, text or bytes to a file in the feed's landing directory."""
    if not isinstance(content, str | bytes):
        content = json.dumps(content, ensure_ascii=False, indent=2)
    path = local(lake.landing(feed)) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return path


def write_landing_file_per_feed(lake: Lakehouse, name: str = "first.json") -> None:
    for feed in feeds.ALL_FEEDS:
        write_landing_file(lake, feed, name, [record(feed)])


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file://"))


def list_file_names(uri: str) -> list[str]:
    """Return the sorted file names in a directory, or an empty list if it does not exist."""
    return sorted(path.name for path in local(uri).glob("*") if path.is_file())


def read_raw_parquet_rows(uri: str, columns: Iterable[str]) -> list[tuple]:
    """Read every file under a directory as Parquet with an external reader, regardless of name."""
    paths = [str(path) for path in local(uri).rglob("*") if path.is_file()]
    if not paths:
        return []
    relation = duckdb.connect().read_parquet(paths, hive_partitioning=True)
    return relation.select(*(f'"{name}"' for name in columns)).fetchall()


def get_table_versions(lake: Lakehouse) -> dict[str, int]:
    return {table.root: table.version for table in lake.all_tables()}


def write_export(
    output_dir: Path,
    rows_by_feed: Mapping[Feed, Sequence[dict]],
    pending_files: Sequence[dict] = (),
    on_top_of: str | None = None,
) -> str:
    """Write an export of the given rows, preceded by those of the ``on_top_of`` export if set."""
    output_dir.mkdir(parents=True, exist_ok=True)
    tables = {
        feed.name: _to_arrow_table(rows_by_feed.get(feed, ()), feed.bronze_columns)
        for feed in feeds.ALL_FEEDS
    }
    tables[export.LANDING_FILES_TABLE] = _to_arrow_table(
        pending_files, landing.FILE_COLUMNS
    )
    for name, table in tables.items():
        if on_top_of:
            base_table = pq.read_table(
                Path(on_top_of, f"{name}.parquet"), columns=table.column_names
            )
            table = pa.concat_tables([base_table.cast(table.schema), table])
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _to_arrow_table(rows: Sequence[dict], columns: Mapping[str, str]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)
