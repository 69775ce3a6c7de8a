"""Tests for validation error summaries and schema inference, using hand-written rows and files."""

from datetime import date

from lastro.layers import queries as layers
from lastro.model import feeds
from lastro.quality import faults, queries
from tests.compare import collect_sorted_rows
from tests.records import create_bronze_df, write_landing_file, row


def test_error_summary_distinguishes_format_errors_from_unrecoverable_values(spark):
    # Synthetic, deliberately invalid values.
    overrides_by_feed = {
        feeds.ACCOUNTS: [
            {},
            {"tipo_conta": " POUPANCA "},
            {"tipo_conta": "poupança", "data_abertura": "16/01/2023"},
            {"tipo_conta": "investimento", "agencia": " 12"},
            {"data_abertura": "30/02/2023", "id_conta": None},
        ],
        feeds.TRANSFERS: [{"timestamp": "10/01/2024 12:00:00"}, {"timestamp": "ontem"}],
    }
    rows = {
        feed: [row(feed, **overrides) for overrides in overrides_by_feed[feed]]
        for feed in overrides_by_feed
    }
    report_df = faults.summarize_validation_errors(
        {feed: create_bronze_df(spark, feed, rows[feed]) for feed in rows}
    )
    day = date(2024, 1, 11)
    assert collect_sorted_rows(report_df) == [
        ("contas", day, "agencia", 1, 1, 0, 0.2),
        ("contas", day, "data_abertura", 2, 1, 1, 0.4),
        ("contas", day, "id_conta", 1, 0, 0, 0.2),
        ("contas", day, "tipo_conta", 3, 2, 2, 0.6),
        ("transacoes_pix", day, "timestamp", 2, 1, 1, 1.0),
    ]


def test_inferred_schema_includes_every_field_from_valid_files(spark, lake):
    first = {
        "n": 1,
        "valor": 2,
        "ok": True,
        "mixed": 5,
        "a.b": {"c": [1]},
        "none": None,
    }
    second = {"n": 2**40, "valor": 2.5, "ok": None, "mixed": "cinco", "N": "null"}
    write_landing_file(lake, feeds.TRANSFERS, "a.json", [first, second])
    write_landing_file(lake, feeds.TRANSFERS, "cut.json", '[{"never": 1}')
    inferred_df = layers.scan_landing_inferred(spark, lake.root).drop("filename")
    string_dtypes = dict.fromkeys(["N_", "a.b", "mixed", "none"], "string")
    assert dict(inferred_df.dtypes) == string_dtypes | {
        "n": "bigint",
        "ok": "boolean",
        "valor": "double",
    }
    assert collect_sorted_rows(inferred_df) == [
        (None, '{"c":[1]}', "5", 1, None, True, 2.0),
        ("null", None, "cinco", 2**40, None, None, 2.5),
    ]


def test_schema_drift_reports_raw_json_types(spark, lake):
    values_by_type = {
        "string": ["5", "true", "null", "{}", "", '"\\' * 200_000],
        "number": [5, -0.5, 10**40],
        "boolean": [True, False],
        "object": [{"s": "1"}],
        "array": [[]],
        "null": [None],
    }
    records = [
        {"valor": value} for values in values_by_type.values() for value in values
    ]
    write_landing_file(lake, feeds.TRANSFERS, "a.json", records)
    drift_df = queries.landing_schema_drift(spark, lake.root).where(
        "field_name = 'valor'"
    )
    counts = dict(drift_df.select("json_type", "n_records").collect())
    assert counts == {
        json_type: len(values) for json_type, values in values_by_type.items()
    }
