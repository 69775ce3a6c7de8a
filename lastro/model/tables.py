"""The four silver tables: source feeds, schemas, type conversions and merge rules."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from lastro.functions.conversions import (
    DATE,
    DIGITS_AS_INT,
    DIGITS_AS_TEXT,
    TIMESTAMP,
    INT,
    LOAD_TIME,
    MONEY,
    MONTH_END,
    UNSIGNED_INT,
    POSITIVE_FLAG,
    TEXT,
    Conversion,
    enum_conversion,
    required,
)
from lastro.model import feeds, labels
from lastro.model.feeds import Feed


@dataclass(frozen=True, eq=False)
class SilverTable:
    """A typed table definition whose first column is the primary key.

    ``renamed`` maps feed columns to their silver names, and ``derived`` maps computed columns to
    their source columns. An ``insert_only`` table keeps the first version of each key; other
    tables are upserted and keep the latest.
    """

    name: str
    comment: str
    feeds: tuple[Feed, ...]
    columns: Mapping[str, Conversion]
    renamed: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)
    insert_only: bool = False
    partition_by: str | None = None

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def types(self) -> dict[str, str]:
        return {name: conversion.data_type for name, conversion in self.columns.items()}


CUSTOMERS = SilverTable(
    name="clientes_cadastrados",
    comment="Each customer as last registered: identity, contact details and credit score.",
    feeds=(feeds.CUSTOMERS,),
    columns={
        "id_cliente": required(TEXT),
        "nome_cliente": TEXT,
        "cpf": TEXT,
        "data_nascimento": DATE,
        "email": TEXT,
        "telefone": DIGITS_AS_TEXT,
        "cidade": TEXT,
        "estado": TEXT,
        "cep": DIGITS_AS_INT,
        "data_cadastro": DATE,
        "score_credito": INT,
        "timestamp_ingestao": LOAD_TIME,
    },
    renamed={"nome": "nome_cliente"},
)

ACCOUNTS = SilverTable(
    name="contas_clientes",
    comment="Each account as last reported: owner, type, opening balance, overdraft and status.",
    feeds=(feeds.ACCOUNTS,),
    columns={
        "id_conta": required(TEXT),
        "id_cliente": TEXT,
        "agencia_conta": UNSIGNED_INT,
        "numero_conta": DIGITS_AS_INT,
        "tipo_conta": enum_conversion(labels.ACCOUNT_TYPES, "smallint"),
        "saldo_inicial": MONEY,
        "cheque_especial_status": POSITIVE_FLAG,
        "limite_cheque_especial": MONEY,
        "data_abertura": DATE,
        "status": enum_conversion(labels.ACCOUNT_STATUSES, "smallint"),
        "timestamp_ingestao": LOAD_TIME,
    },
    renamed={"agencia": "agencia_conta"},
    derived={"cheque_especial_status": "limite_cheque_especial"},
)

CARDS = SilverTable(
    name="cartoes_cred_debt",
    comment="Each card as last reported: account, network, limits, expiry and status.",
    feeds=(feeds.CARDS,),
    columns={
        "id_cartao": required(TEXT),
        "id_conta": TEXT,
        "bandeira": enum_conversion(labels.CARD_NETWORKS, "smallint"),
        "ultimos_4_digitos": UNSIGNED_INT,
        "limite_total": MONEY,
        "limite_disponivel": MONEY,
        "data_expiracao": MONTH_END,
        "status": enum_conversion(labels.CARD_STATUSES, "smallint"),
        "modalidade": enum_conversion(labels.CARD_MODES, "tinyint"),
        "data_emissao": DATE,
        "timestamp_ingestao": LOAD_TIME,
    },
)

TRANSACTIONS = SilverTable(
    name="transacoes_cred_debt_pix",
    comment="Each PIX transfer and card purchase as first delivered; never changed afterwards.",
    feeds=(feeds.TRANSFERS, feeds.PURCHASES),
    columns={
        "id_transacao": required(TEXT),
        "id_cartao": required(TEXT),
        "id_conta_origem": required(TEXT),
        "id_conta_destino": required(TEXT),
        "chave_pix_destino": TEXT,
        "tipo_chave_pix_destino": TEXT,
        "descricao_pix": TEXT,
        "valor_total_transacao": required(MONEY),
        "parcelas": INT,
        "valor_parcela": MONEY,
        "estabelecimento": TEXT,
        "categoria": TEXT,
        "cidade_estabelecimento": TEXT,
        "estado_estabelecimento": TEXT,
        "modalidade": TEXT,
        "status": required(enum_conversion(labels.TRANSACTION_STATUSES, "tinyint")),
        "timestamp_transacao": required(TIMESTAMP),
        "data_processamento": required(DATE),
        "timestamp_ingestao": LOAD_TIME,
    },
    renamed={
        "valor": "valor_total_transacao",
        "valor_total": "valor_total_transacao",
        "tipo_chave": "tipo_chave_pix_destino",
        "descricao": "descricao_pix",
        "timestamp": "timestamp_transacao",
    },
    insert_only=True,
    partition_by="data_processamento",
)

MASTER_DATA = (CUSTOMERS, ACCOUNTS, CARDS)
ALL = (*MASTER_DATA, TRANSACTIONS)


def get_table_for_feed(feed: Feed) -> SilverTable:
    """Return the silver table that a feed is loaded into."""
    return next(table for table in ALL if feed in table.feeds)
