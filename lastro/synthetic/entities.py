"""Generate synthetic records in the landing schemas, deterministically by seed and row number."""

from calendar import monthrange
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions import money
from lastro.functions.draws import DEFAULT_SEED, SeededRandom
from lastro.layers.parties import PIX_KEY_OWNER_COLUMNS, with_pix_key
from lastro.model import feeds, labels
from lastro.model.feeds import Feed
from lastro.operators.foreign_keys import Parents
from lastro.sources import frames
from lastro.synthetic import vocabulary as words

_ROWS_PER_TASK = 1_000_000


def customers(
    spark: SparkSession, n: int, today: date, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate customers aged 18 to 80 who signed up in the last five years."""
    rng = SeededRandom(seed, feeds.CUSTOMERS.name, ("number",))
    min_birth_date = _add_years(today, -81) + timedelta(days=1)
    name_parts = [rng.choice("first name", words.FIRST_NAMES)]
    name_parts += [
        rng.choice(f"surname {position}", words.SURNAMES) for position in range(2)
    ]
    cpf_parts = [rng.below(f"cpf {position}", 1000) for position in range(3)]
    phone_parts = [
        rng.integer("area", 11, 99),
        *(rng.below(f"phone {part}", 10_000) for part in "ab"),
    ]
    postcode_parts = (rng.integer("zone", 1000, 99_999), rng.below("cep", 1000))
    domain = rng.choice("domain", words.EMAIL_DOMAINS)
    columns = {
        "id_cliente": _format_id(feeds.CUSTOMERS, 6),
        "nome": F.concat_ws(" ", *name_parts),
        "cpf": F.format_string(
            "%03d.%03d.%03d-%02d", *cpf_parts, rng.below("cpf check", 100)
        ),
        "data_nascimento": rng.day("birth", min_birth_date, _add_years(today, -18)),
        "email": F.format_string("cliente%d@%s", "number", domain),
        "telefone": F.format_string("+55 (%d) 9%04d-%04d", *phone_parts),
        "cidade": _random_city(rng),
        "estado": rng.choice("state", words.STATES),
        "cep": F.format_string("%05d-%03d", *postcode_parts),
        "data_cadastro": _random_recent_date(rng, "sign-up", today, years=5),
        "score_credito": rng.integer("score", 300, 1000),
    }
    return frames.cast_to_schema(
        _generate_row_numbers(spark, n).withColumns(columns), feeds.CUSTOMERS.columns
    )


def accounts(
    owners: Parents, n: int, today: date, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate accounts for the given customers. Each customer may have zero or more accounts."""
    rng = SeededRandom(seed, feeds.ACCOUNTS.name, ("number",))
    account_number_parts = (
        rng.integer("account number", 100_000, 999_999),
        rng.below("check digit", 10),
    )
    columns = {
        "id_conta": _format_id(feeds.ACCOUNTS, 7),
        "agencia": F.format_string("%04d", rng.integer("branch", 1, 9999)),
        "numero_conta": F.format_string("%d-%d", *account_number_parts),
        "tipo_conta": rng.choice("type", labels.ACCOUNT_TYPES),
        "saldo_inicial": rng.money("balance", 0, 50_000),
        "limite_cheque_especial": rng.choice("overdraft", words.OVERDRAFT_LIMITS),
        "data_abertura": _random_recent_date(rng, "opening", today, years=5),
        "status": rng.weighted("status", words.ACCOUNT_STATUS_WEIGHTS),
    }
    accounts_df = owners.require(min(n, 1)).draw(
        _generate_row_numbers(owners.spark, n), rng, "id_cliente"
    )
    return frames.cast_to_schema(
        accounts_df.withColumns(columns), feeds.ACCOUNTS.columns
    )


def cards(
    active_accounts: Parents, n: int, today: date, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate cards for the given accounts, with 10% to 100% of the credit limit available."""
    rng = SeededRandom(seed, feeds.CARDS.name, ("number",))
    credit_limit = rng.choice("limit", words.CARD_LIMITS)
    expiry_date = rng.day("expiry", today, _add_years(today, 5))
    columns = {
        "id_cartao": _format_id(feeds.CARDS, 7),
        "bandeira": rng.choice("network", labels.CARD_NETWORKS),
        "ultimos_4_digitos": rng.integer("digits", 1000, 9999),
        "limite_total": credit_limit,
        "limite_disponivel": rng.money(
            "available", F.ceil(credit_limit / 10), credit_limit
        ),
        "data_expiracao": F.date_format(expiry_date, "MM/yyyy"),
        "status": rng.weighted("status", words.CARD_STATUS_WEIGHTS),
        "modalidade": rng.choice("mode", labels.CARD_MODES),
        "data_emissao": _random_recent_date(rng, "issue", today, years=4),
    }
    cards_df = active_accounts.require(1).draw(
        _generate_row_numbers(active_accounts.spark, n), rng, "id_conta"
    )
    return frames.cast_to_schema(cards_df.withColumns(columns), feeds.CARDS.columns)


def transfers(
    active_accounts: Parents,
    per_day: int,
    last_day: date,
    days: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate PIX transfers between distinct accounts, which must include the owner columns."""
    rng = SeededRandom(seed, feeds.TRANSFERS.name, ("id_transacao",))
    columns = {
        "valor": rng.money("amount", 1, 5000),
        "tipo_chave": rng.choice("key type", labels.PIX_KEY_TYPES),
        "descricao": rng.choice("description", (*labels.PIX_DESCRIPTIONS, None)),
        "status": rng.weighted("status", words.TRANSFER_STATUS_WEIGHTS),
    }
    account_pairs_df = active_accounts.draw_two(
        _generate_base_transactions(
            active_accounts.spark, feeds.TRANSFERS, rng, per_day, last_day, days
        ),
        rng,
        first=["id_conta AS id_conta_origem"],
        second=[
            "id_conta AS id_conta_destino",
            "owner_found",
            *PIX_KEY_OWNER_COLUMNS.values(),
        ],
    )
    transfers_df = with_pix_key(
        account_pairs_df.withColumns(columns), "tipo_chave", seed
    )
    transfers_df = transfers_df.withColumn(
        "chave_pix_destino", F.coalesce("owner_key", "random_key")
    )
    return frames.cast_to_schema(transfers_df, feeds.TRANSFERS.columns)


def purchases(
    active_cards: Parents,
    per_day: int,
    last_day: date,
    days: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate purchases on the given cards. Amount and instalments are independent of the card."""
    rng = SeededRandom(seed, feeds.PURCHASES.name, ("id_transacao",))
    merchant_name_parts = (
        rng.choice("shop kind", words.MERCHANT_PREFIXES),
        rng.choice("founder", words.SURNAMES),
        rng.choice("company form", words.COMPANY_SUFFIXES),
    )
    columns = {
        "valor_total": rng.money("amount", 5, 3000),
        "parcelas": rng.weighted("instalments", words.INSTALMENT_WEIGHTS),
        "estabelecimento": F.concat_ws(" ", *merchant_name_parts),
        "categoria": rng.choice("category", labels.MERCHANT_CATEGORIES),
        "cidade_estabelecimento": _random_city(rng),
        "estado_estabelecimento": rng.choice("state", words.STATES),
        "modalidade": rng.choice("mode", labels.PURCHASE_MODES),
        "status": rng.weighted("status", words.PURCHASE_STATUS_WEIGHTS),
    }
    base_df = _generate_base_transactions(
        active_cards.spark, feeds.PURCHASES, rng, per_day, last_day, days
    )
    purchases_df = (
        active_cards.require(1).draw(base_df, rng, "id_cartao").withColumns(columns)
    )
    purchases_df = purchases_df.withColumn(
        "valor_parcela", money.instalment_amount("valor_total", "parcelas")
    )
    return frames.cast_to_schema(purchases_df, feeds.PURCHASES.columns)


def _generate_row_numbers(spark: SparkSession, n: int) -> DataFrame:
    n_partitions = max(spark.sparkContext.defaultParallelism, n // _ROWS_PER_TASK)
    return spark.range(1, n + 1, numPartitions=n_partitions).toDF("number")


def _generate_base_transactions(
    spark: SparkSession,
    feed: Feed,
    rng: SeededRandom,
    per_day: int,
    last_day: date,
    days: int,
) -> DataFrame:
    """Generate ``per_day`` transaction IDs, dates and timestamps for each of ``days`` days."""
    divisor = max(per_day, 1)
    base_df = _generate_row_numbers(spark, per_day * days).selectExpr(
        f"string(DATE '{last_day}' - int((number - 1) div {divisor})) AS data_processamento",
        f"(number - 1) % {divisor} + 1 AS counter",
    )
    id_prefix = F.expr(f"'{feed.id_prefix}' || replace(data_processamento, '-')")
    time_parts = (
        rng.below("hour", 24),
        rng.below("minute", 60),
        rng.below("second", 60),
    )
    time_of_day = F.concat_ws(
        ":", *(F.lpad(part.cast("string"), 2, "0") for part in time_parts)
    )
    transactions_df = base_df.withColumn(
        "id_transacao", F.concat(id_prefix, _zero_pad("counter", 6))
    )
    return transactions_df.withColumn(
        "timestamp", F.concat_ws("T", "data_processamento", time_of_day)
    )


def _format_id(feed: Feed, width: int) -> Column:
    return F.concat(F.lit(feed.id_prefix), _zero_pad("number", width))


def _zero_pad(column: str, width: int) -> Column:
    """Left-pad a numeric column with zeros to ``width`` digits without truncating longer values."""
    return F.expr(
        f"repeat('0', {width} - length(string({column}))) || string({column})"
    )


def _random_city(rng: SeededRandom) -> Column:
    parts = (
        rng.choice("city", words.CITY_PREFIXES),
        rng.choice("region", words.CITY_SUFFIXES),
    )
    return F.concat_ws(" ", *parts)


def _random_recent_date(
    rng: SeededRandom, name: str, today: date, years: int
) -> Column:
    return rng.day(name, _add_years(today, -years) + timedelta(days=1), today)


def _add_years(base_date: date, years: int) -> date:
    """Shift a date by ``years``, clamping 29 February to the 28th in non-leap years."""
    year = base_date.year + years
    return base_date.replace(
        year=year, day=min(base_date.day, monthrange(year, base_date.month)[1])
    )
