"""Edge-case rows and landing files for the tests.

All data is synthetic, including the deliberately corrupted text. Values are sampled from small
sets so that ties, key collisions, cycles and exact boundary values all occur.
"""

import json
import math
import unicodedata
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from lastro.model import feeds, labels
from lastro.model.feeds import Feed
from tests.records import record, row, write_export

CUSTOMERS = [f"CLI9{number:05d}" for number in range(8)]
ACCOUNTS = [f"CONTA9{number:06d}" for number in range(9)] + ["conta ç"]
CARDS = [f"CARD9{number:06d}" for number in range(5)]

# Includes the replay split timestamp and the start of a daylight saving time gap.
BASE_TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 50),
    datetime(2024, 2, 29, 23, 0),
    datetime(2024, 3, 1),
    datetime(2024, 3, 8),
    datetime(2024, 3, 10, 2, 0),
]
# Offsets exactly at the rules' time thresholds, and one microsecond past them.
OFFSETS = [
    timedelta(seconds=seconds, microseconds=microseconds)
    for seconds in (0, 120, 600, 1800, 3600)
    for microseconds in (0, 0, 1)
]
AMOUNTS = [100.0, 100.0, 90.0, 89.99, 5.01, 0.00005, 0.0, -7.5, 4000.0]

_BLANKS = [None, "", "  "]
_INVALID_DATES = ["", "2023-02-30", "17/05/1990", "2024-1-5", "0000-01-01"]
_INVALID_DATES += ["2024-01-05 ", "2024-01-05\n"]
_INVALID_AMOUNTS = [math.nan, math.inf, 1e15, -1e13]
_INVALID_TIMESTAMPS = [
    "2024-01-10 12:00:00",
    "2024-01-10T24:00:00",
    "2024-01-10T12:00:00Z",
    None,
]

# Values by feed and column that are either valid but unusual, or must be rejected.
EDGE_CASE_VALUES = {
    feeds.CUSTOMERS: {
        "id_cliente": _BLANKS,
        "nome": [None, "", "😀", "￿"],
        "data_nascimento": [None, *_INVALID_DATES],
        "telefone": [None, "sem telefone", "٣"],
        "cep": [None, "99999999999", "00000-000"],
        "score_credito": [None, 2**31, -5],
    },
    feeds.ACCOUNTS: {
        "id_conta": _BLANKS,
        "agencia": [None, "", " 12", "+12", "99999999999"],
        "numero_conta": [None, "x", "21474836-48"],
        "tipo_conta": [
            None,
            "poupanca",
            unicodedata.normalize("NFD", "poupança"),
            "CORRENTE",
        ],
        "saldo_inicial": [None, *_INVALID_AMOUNTS],
        "limite_cheque_especial": [None, 10**15, -1],
        "status": [None, "ativa "],
    },
    feeds.CARDS: {
        "id_cartao": _BLANKS,
        "bandeira": [None, "Amex", "VISA"],
        "ultimos_4_digitos": [None, "**12", "0007"],
        "limite_disponivel": [None, *_INVALID_AMOUNTS],
        "data_expiracao": [None, "13/2028", "2/2028", "02/28"],
    },
    feeds.TRANSFERS: {
        "id_transacao": [*_BLANKS, "PIX2024011000000", "PIX20240110" + "9" * 18],
        "id_conta_destino": _BLANKS,
        "valor": [None, *_INVALID_AMOUNTS],
        "descricao": ['com "aspas"\ne quebra 😀', ""],
        "status": [None, "APROVADA", "estornada"],
        "timestamp": [
            *_INVALID_TIMESTAMPS,
            "2024-01-10T12:00:00.1234567",
            "2024-01-10T12:00:00.5",
        ],
        "data_processamento": [None, "2024-01-09", *_INVALID_DATES],
    },
    feeds.PURCHASES: {
        "id_cartao": _BLANKS,
        "parcelas": [None, 0, -1, 13, 2**31],
        "valor_parcela": [None, *_INVALID_AMOUNTS],
        "estabelecimento": [*_BLANKS, "ARMAZÉM EXEMPLO LTDA", "ab", "…"],
        "timestamp": _INVALID_TIMESTAMPS,
    },
}


def write(folder: Path, base_export: str) -> str:
    """Write a copy of ``base_export`` with the edge-case rows and landing files added."""
    rng = Random(7)
    rows_by_feed = {feed: _generate_rows(feed, rng) for feed in feeds.ALL_FEEDS}
    return write_export(
        folder, rows_by_feed, _generate_landing_files(rng), on_top_of=base_export
    )


def _generate_record(feed: Feed, rng: Random) -> dict:
    choice = rng.choice
    if feed is feeds.CUSTOMERS:
        return {
            "id_cliente": choice(CUSTOMERS),
            "cpf": choice(
                [None, "", "999.000.111-00", "99900011100", *map(str, range(20))]
            ),
            "email": choice(
                [None, " ", " A@correio.example", "a@correio.example", *"bcdefghij"]
            ),
            "telefone": choice([None, None, None, "+55 11 90000-0001", "11900000001"]),
            "estado": choice([None, "SP", "sp", "RJ"]),
            "data_cadastro": choice([None, "2024-02-29", "2025-01-01"]),
        }
    if feed is feeds.ACCOUNTS:
        return {
            "id_conta": choice(ACCOUNTS[1:]),
            "id_cliente": choice([None, "CLI999999", *CUSTOMERS]),
            "saldo_inicial": choice([None, -1.0, *AMOUNTS]),
            "limite_cheque_especial": choice([None, 0, 500]),
            "status": choice(["ativa", *labels.ACCOUNT_STATUSES]),
        }
    if feed is feeds.CARDS:
        return {
            "id_cartao": choice(CARDS[1:]),
            "id_conta": choice([None, *ACCOUNTS]),
            "limite_total": choice([None, 0, 500]),
            "data_expiracao": choice(["02/2024", "02/2028"]),
            "status": choice([None, "ativo", *labels.CARD_STATUSES]),
        }
    prefix = choice([feed.id_prefix] * 20 + ["PIX", "CARD", "pix"])
    common_fields = {
        "id_transacao": f"{prefix}20240401{rng.randrange(500):06d}",
        "status": choice(["aprovada"] * 6 + ["recusada", "pendente"]),
        "at": choice(BASE_TIMESTAMPS) + choice(OFFSETS),
    }
    if feed is feeds.TRANSFERS:
        return common_fields | {
            "id_conta_origem": choice(ACCOUNTS[:4] * 3 + ACCOUNTS),
            "id_conta_destino": choice(ACCOUNTS[:4] * 3 + ACCOUNTS),
            "valor": choice(AMOUNTS),
            "chave_pix_destino": choice([None, " ", " Chave", "chave"]),
            "tipo_chave": choice([None, "cpf", *labels.PIX_KEY_TYPES]),
            "descricao": choice([None, labels.REFUND_DESCRIPTION]),
        }
    return common_fields | {
        "id_cartao": choice(CARDS),
        "valor_total": choice(AMOUNTS),
        "parcelas": choice([1, 2, 12]),
        "estabelecimento": choice(["Armazém Exemplo Ltda.", "Armazem Exemplo"]),
        "categoria": choice([None, "saude", "SAUDE", "e-commerce"]),
        "estado_estabelecimento": choice([None, "SP", "SP", "AM"]),
        "modalidade": choice([None, *labels.PURCHASE_MODES]),
    }


def _generate_rows(feed: Feed, rng: Random) -> list[dict]:
    edge_case_overrides = [
        {column: value}
        for column, values in EDGE_CASE_VALUES[feed].items()
        for value in values
    ]
    empty_overrides = [{}] * (500 if "timestamp" in feed.columns else 60)
    rows = [
        row(
            feed,
            rng.choice(BASE_TIMESTAMPS),
            rng.choice("ab"),
            **_generate_record(feed, rng) | overrides,
        )
        for overrides in edge_case_overrides + empty_overrides
    ]
    return rows + rows[::9]


def _generate_landing_files(rng: Random) -> list[dict]:
    files = []
    for feed in feeds.ALL_FEEDS:
        records = [record(feed, **_generate_record(feed, rng)) for _ in range(20)]
        numeric_column = next(
            name for name, data_type in feed.columns.items() if data_type != "string"
        )
        schema_drift_records = [
            dict(reversed(records[0].items()))
            | {"extra": {"nested": [1, None]}, "flag": True},
            records[1] | {numeric_column: "N/D"},
            records[2] | {numeric_column: "12"},
            {feed.key: None, feed.key.upper(): "x"},
            {},
        ]
        valid_json = json.dumps(records, ensure_ascii=False, indent=2)
        file_contents = {
            "sound.json": valid_json,
            "copy with space%20.json": valid_json,
            "drifted.json": json.dumps(schema_drift_records),
            "no records.json": " [ ] ",
            "empty.json": "",
            "cut.json": valid_json[:-40],
            "twice.json": valid_json + valid_json,
            "object.json": json.dumps(records[0]),
            "mixed.json": json.dumps([records[0], 5]),
            "hole.json": json.dumps([records[0], None]),
            "unfinished.json.tmp": valid_json,
            "shouting.JSON": valid_json,
        }
        files += [
            (f"{feed.name} {name}", feed.name, content)
            for name, content in file_contents.items()
        ]
        files.append((f"_{feed.name}.json", feed.name, valid_json))
    files.append(("stray.json", "Contas_antigas", "[{}]"))
    arrival_times = (
        datetime(2024, 3, 25) + timedelta(hours=rng.randrange(168)) for _ in files
    )
    return [
        {
            "nome_arquivo": name,
            "entidade": folder,
            "recebido_em": arrival_time,
            "conteudo": content,
        }
        for (name, folder, content), arrival_time in zip(files, arrival_times)
    ]
