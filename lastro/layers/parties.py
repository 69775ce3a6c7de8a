"""Resolve the account and customer for each transaction.

A transaction references an *instrument*: a card for a purchase, an account for a transfer. Mapping
both kinds in one table lets a single join on a non-null key resolve the account and customer, and
lets reports aggregate by instrument before that join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro import runtime
from lastro.functions.draws import DEFAULT_SEED, SeededRandom
from lastro.model.labels import CARD_CHANNEL, PIX_CHANNEL, RANDOM_PIX_KEY_TYPE
from lastro.operators.joins import skew_aware_join, is_small, lookup_join

INSTRUMENT_KEY = ("canal", "instrument")

# Maps each PIX key type that is based on an owner attribute to that attribute's column.
PIX_KEY_OWNER_COLUMNS = {"CPF": "cpf", "email": "email", "telefone": "telefone"}


def payments(transactions: DataFrame) -> DataFrame:
    """Rename the date and amount to ``data`` and ``valor``; add ``canal`` and ``instrument``."""
    column_mapping = {"data_processamento": "data", "valor_total_transacao": "valor"}
    return transactions.withColumnsRenamed(column_mapping).selectExpr(
        "*",
        f"if(id_cartao IS NULL, '{PIX_CHANNEL}', '{CARD_CHANNEL}') AS canal",
        "coalesce(id_cartao, id_conta_origem) AS instrument",
    )


def to_payment_legs(transactions: DataFrame) -> DataFrame:
    """Explode each payment into a 'debit' leg, plus a 'credit' leg if it is a transfer."""
    directions_sql = (
        f"if(canal = '{PIX_CHANNEL}', array('debit', 'credit'), array('debit'))"
    )
    return (
        payments(transactions)
        .selectExpr("*", f"explode({directions_sql}) AS direction")
        .withColumn(
            "instrument",
            F.expr("if(direction = 'debit', instrument, id_conta_destino)"),
        )
    )


def build_instruments(
    cards: DataFrame, accounts: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one instrument per card and account, with the account's owner and ``extra_columns``.

    ``account_known`` is null for a card whose account is missing from ``accounts``.
    """
    account_lookup = accounts.selectExpr(
        "id_conta", "id_cliente", "true AS account_known", *extra_columns
    )
    card_instruments = cards.selectExpr(
        f"'{CARD_CHANNEL}' canal", "id_cartao AS instrument", "id_conta"
    )
    account_instruments = account_lookup.selectExpr(
        f"'{PIX_CHANNEL}' AS canal", "id_conta AS instrument", "*"
    )
    return account_instruments.unionByName(
        lookup_join(card_instruments, account_lookup, "id_conta")
    )


def get_holder_lookups(
    cards: DataFrame, accounts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the card-to-account and account-to-owner lookup tables."""
    return cards.select("id_cartao", "id_conta"), accounts.select(
        "id_conta", "id_cliente"
    )


def with_holder(
    payments_df: DataFrame,
    cards: DataFrame,
    accounts: DataFrame,
    within: str | None = None,
) -> DataFrame:
    """Add the ``id_conta`` and ``id_cliente`` of each payment's instrument, null if unknown.

    Payments are not shuffled if both tables from :func:`get_holder_lookups` can be broadcast.
    Otherwise they are joined to the wider instrument table, which takes one shuffle instead of two.
    """
    card_accounts, account_owners = (
        runtime.materialize(df, within) for df in get_holder_lookups(cards, accounts)
    )
    if is_small(card_accounts) and is_small(account_owners):
        with_account = _with_transfer_account(
            payments_df.join(F.broadcast(card_accounts), "id_cartao", "left")
        )
        return with_account.join(F.broadcast(account_owners), "id_conta", "left")
    holders = build_instruments(card_accounts, account_owners).drop("account_known")
    return _with_transfer_account(
        skew_aware_join(
            payments_df, holders, INSTRUMENT_KEY, "id_transacao", within=within
        )
    )


def totals_with_holder(
    totals: DataFrame, cards: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Like :func:`with_holder`, for payments pre-aggregated by instrument, which have no skew."""
    holders = build_instruments(cards, accounts).drop("account_known")
    return _with_transfer_account(totals.join(holders, list(INSTRUMENT_KEY), "left"))


def _with_transfer_account(df: DataFrame) -> DataFrame:
    """Set each transfer's ``id_conta`` to its instrument, even if that account is unknown."""
    return df.withColumn(
        "id_conta", F.expr(f"if(canal = '{PIX_CHANNEL}', instrument, id_conta)")
    )


def join_account_owners(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each account to its owner's name and contact details, all null if there is no owner."""
    owner_columns = ("nome_cliente", *PIX_KEY_OWNER_COLUMNS.values())
    owners = customers.selectExpr("id_cliente", "true AS found", *owner_columns)
    return lookup_join(
        accounts.select("id_conta", "id_cliente"), owners, "id_cliente"
    ).selectExpr(
        "id_conta", "id_cliente", "found IS NOT NULL AS owner_found", *owner_columns
    )


def with_pix_key(
    transfers: DataFrame, key_type_column: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add the payee's PIX key to transfers that already have the payee's owner columns.

    ``key_source`` names the owner attribute held in ``owner_key``. For any other key type, or if
    there is no owner, it is 'aleatoria' and ``random_key`` holds a deterministic UUID.
    """
    uses_owner_key = F.expr(
        f"owner_found AND {key_type_column} IN {tuple(PIX_KEY_OWNER_COLUMNS)}"
    )
    when_clauses = " ".join(
        f"WHEN '{label}' THEN {column}"
        for label, column in PIX_KEY_OWNER_COLUMNS.items()
    )
    random_key = SeededRandom(seed, "pix", ("id_transacao",)).uuid("key")
    return transfers.withColumns(
        {
            "key_source": F.when(uses_owner_key, F.col(key_type_column)).otherwise(
                RANDOM_PIX_KEY_TYPE
            ),
            "owner_key": F.expr(f"CASE {key_type_column} {when_clauses} END"),
            "random_key": F.when(uses_owner_key, None).otherwise(random_key),
        }
    )


def resolve_pix_keys(transfers: DataFrame, owners: DataFrame) -> DataFrame:
    """Resolve each silver transfer's PIX key from the payee's current details."""
    payees = owners.selectExpr(
        "id_conta AS id_conta_destino", "owner_found", *PIX_KEY_OWNER_COLUMNS.values()
    )
    with_payee = skew_aware_join(transfers, payees, "id_conta_destino", "id_transacao")
    with_key = with_pix_key(with_payee, "tipo_chave_pix_destino")
    return with_key.select(
        "id_transacao", "id_conta_destino", "key_source", "owner_key", "random_key"
    )
