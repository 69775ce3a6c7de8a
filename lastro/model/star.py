"""The gold star schema: one fact table and three dimensions, each keyed by its first column."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class GoldTable:
    """A star schema table definition with an optional date partition column."""

    name: str
    comment: str
    columns: Mapping[str, str]
    partition_by: str | None = None

    @property
    def key(self) -> str:
        return next(iter(self.columns))


FACTS = GoldTable(
    name="fct_transacoes",
    comment="Each transaction with its channel, paying account and customer.",
    columns={
        "id_transacao": "string",
        "canal": "string",
        "id_conta": "string",
        "id_cliente": "string",
        "data": "date",
        "status": "tinyint",
        "valor": "decimal(17,4)",
    },
    partition_by="data",
)

CUSTOMERS = GoldTable(
    name="dim_cliente",
    comment="Each customer, without documents or contact details.",
    columns={
        "id_cliente": "string",
        "nome_cliente": "string",
        "data_nascimento": "date",
        "cidade": "string",
        "estado": "string",
        "data_cadastro": "date",
        "score_credito": "int",
    },
)

ACCOUNTS = GoldTable(
    name="dim_conta",
    comment="Each account, with its type and status in words.",
    columns={
        "id_conta": "string",
        "id_cliente": "string",
        "agencia_conta": "int",
        "tipo_conta": "string",
        "limite_cheque_especial": "decimal(17,4)",
        "data_abertura": "date",
        "status": "string",
    },
)

CALENDAR = GoldTable(
    name="dim_tempo",
    comment="Each day from the first transaction to the last.",
    columns={
        "data": "date",
        "ano": "int",
        "trimestre": "int",
        "mes": "int",
        "dia": "int",
        "dia_semana": "int",
    },
)

ALL_TABLES = (FACTS, CUSTOMERS, ACCOUNTS, CALENDAR)
