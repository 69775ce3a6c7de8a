"""Source schemas of the five feeds that arrive as JSON files."""

from collections.abc import Mapping
from dataclasses import dataclass

# Added to every bronze record: source file, ingestion timestamp and source system.
LINEAGE_COLUMNS = {
    "filename": "string",
    "timestamp_ingestao_bronze": "timestamp_ntz",
    "origem_arquivo": "string",
}


@dataclass(frozen=True, eq=False)
class Feed:
    """A source feed definition. ``name`` identifies both its landing directory and bronze table."""

    name: str
    id_prefix: str
    columns: Mapping[str, str]

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def bronze_columns(self) -> dict[str, str]:
        return {**self.columns, **LINEAGE_COLUMNS}

    @property
    def rejected_columns(self) -> dict[str, str]:
        return {**self.bronze_columns, "bad_columns": "string"}


CUSTOMERS = Feed(
    name="clientes",
    id_prefix="CLI",
    columns={
        "id_cliente": "string",
        "nome": "string",
        "cpf": "string",
        "data_nascimento": "string",
        "email": "string",
        "telefone": "string",
        "cidade": "string",
        "estado": "string",
        "cep": "string",
        "data_cadastro": "string",
        "score_credito": "bigint",
    },
)

ACCOUNTS = Feed(
    name="contas",
    id_prefix="CONTA",
    columns={
        "id_conta": "string",
        "id_cliente": "string",
        "agencia": "string",
        "numero_conta": "string",
        "tipo_conta": "string",
        "saldo_inicial": "double",
        "limite_cheque_especial": "bigint",
        "data_abertura": "string",
        "status": "string",
    },
)

CARDS = Feed(
    name="cartoes",
    id_prefix="CARD",
    columns={
        "id_cartao": "string",
        "id_conta": "string",
        "bandeira": "string",
        "ultimos_4_digitos": "string",
        "limite_total": "bigint",
        "limite_disponivel": "double",
        "data_expiracao": "string",
        "status": "string",
        "modalidade": "string",
        "data_emissao": "string",
    },
)

TRANSFERS = Feed(
    name="transacoes_pix",
    id_prefix="PIX",
    columns={
        "id_transacao": "string",
        "id_conta_origem": "string",
        "id_conta_destino": "string",
        "valor": "double",
        "chave_pix_destino": "string",
        "tipo_chave": "string",
        "descricao": "string",
        "status": "string",
        "timestamp": "string",
        "data_processamento": "string",
    },
)

PURCHASES = Feed(
    name="transacoes_cartao",
    id_prefix="CARD",
    columns={
        "id_transacao": "string",
        "id_cartao": "string",
        "valor_total": "double",
        "parcelas": "bigint",
        "valor_parcela": "double",
        "estabelecimento": "string",
        "categoria": "string",
        "cidade_estabelecimento": "string",
        "estado_estabelecimento": "string",
        "modalidade": "string",
        "status": "string",
        "timestamp": "string",
        "data_processamento": "string",
    },
)

ALL_FEEDS = (CUSTOMERS, ACCOUNTS, CARDS, TRANSFERS, PURCHASES)

# Each feed's foreign key columns, mapped to the parent feed they reference.
FOREIGN_KEYS = {
    ACCOUNTS: {"id_cliente": CUSTOMERS},
    CARDS: {"id_conta": ACCOUNTS},
    TRANSFERS: {"id_conta_origem": ACCOUNTS, "id_conta_destino": ACCOUNTS},
    PURCHASES: {"id_cartao": CARDS},
}
