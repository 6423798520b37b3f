"""End-to-end tests from CSV to dashboard, using six synthetic orders with hand-computed results."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from orderloom.cli import main
from orderloom.plans import kpis
from orderloom.plans.audits import profile_export
from orderloom.plans.dashboard import kpi_dashboard
from orderloom.plans.load import (
    full_refresh,
    load_and_report,
    reject_log,
    store_summary,
)
from orderloom.schemas import DOCUMENT
from orderloom.sources.csv_export import CsvExport, ExportError, write_csv
from orderloom.sources.files import Folder
from orderloom.sources.store import OrderStore, working_copy
from orderloom.sources.tables import Export, read_export, read_orders, read_table
from orderloom.statements import all_statements, with_views
from tests.comparing import assert_matches_sql, assert_same_rows, to_sorted_rows
from tests.shops import make_document, frame

SOURCES = {
    "orders": """\
order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,\
order_delivered_customer_date,order_estimated_delivery_date
o1,c1,delivered,2018-01-01 10:00:00,2018-01-01 11:00:00,2018-01-12 12:00:00,2018-01-10 00:00:00
o2,c1,delivered,2018-02-01 09:00:00,not a date,2018-02-05 18:00:00,2018-02-10 00:00:00
o3,c2,canceled,2018-02-15 08:00:00,,,2018-03-01 00:00:00
o4,c3,unavailable,2018-03-01 00:00:00,,2018-02-30 00:00:00,2018-03-10 00:00:00
o5,c9,shipped,2018-03-05 12:00:00,2018-03-05 13:00:00,2018-03-20 06:00:00,2018-03-20 00:00:00
o6,c4,delivered,2018-04-01 00:00:00,2018-04-01 01:00:00,2018-04-03 00:00:00,
""",
    "customers": """\
customer_state,customer_id,customer_unique_id,customer_zip_code_prefix,customer_city
sp,c1,u1,01310,sao paulo
SP,c2,u2,13450,santa barbara d'oeste
Sp,c3,u2,13840,MOGI-GUAÇU
rj,c4,u4,20000,NA
MG,c5,u5,30000,belo horizonte
""",
    "products": """\
note,product_id,product_category_name
"a ""quoted"", extra
column\\",p1,toys
,p2,books
,p3,
""",
    "order_items": """\
order_id,order_item_id,product_id,price,freight_value
o1,2,p2,20.00,2.50
o1,1,p1,100.00,10.00
o2,1,p1,50.00,5.00
o3,1,p3,30.00,0.00
o5,1,p9,7.25,1.00
o6,1,p2,40.00,4.00
o9,1,p1,999.00,1.00
""",
    "payments": """\
order_id,payment_sequential,payment_type,payment_installments,payment_value
o1,1,credit_card,3,100.00
o1,2,voucher,1,20.00
o1,3,voucher,1,12.50
o2,1,credit_card,1,55.00
o3,1,boleto,1,30.00
o4,1,credit_card,2.0,15.00
o6,1,credit_card,1,40.00
o6,2,,1,4.00
o9,1,boleto,1,1000.00
""",
}


def write_csv_export(folder: Path, **overrides: str | None) -> CsvExport:
    """Write the source CSV files. An override replaces a file's content; ``None`` omits it."""
    for source, text in (SOURCES | overrides).items():
        if text is not None:
            (folder / f"shop_{source}_2018.csv").write_bytes(text.encode())
    return CsvExport(str(folder))


def collect_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def get_sorted_ids(store: OrderStore) -> list[str]:
    return sorted(row["_id"] for row in store.read().collect())


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> OrderStore:
    store = OrderStore(spark, tmp_path_factory.mktemp("store"))
    full_refresh(write_csv_export(tmp_path_factory.mktemp("export")), store)
    return store


@pytest.fixture
def old_store(spark, tmp_path) -> OrderStore:
    store = OrderStore(spark, tmp_path / "store")
    store.replace_all(frame(spark, DOCUMENT, [make_document("old")]))
    return store


def test_documents(loaded):
    documents = {row[0]: row[1:] for row in to_sorted_rows(loaded.read())}
    summaries = {
        _id: (customer, [item[0] for item in items], len(payments))
        for _id, (_, customer, items, payments) in documents.items()
    }
    assert summaries == {
        "o1": (("c1", "u1", 1310, "Sao Paulo", "SP"), [1, 2], 3),
        "o2": (("c1", "u1", 1310, "Sao Paulo", "SP"), [1], 1),
        "o3": (("c2", "u2", 13450, "Santa Barbara D'Oeste", "SP"), [1], 1),
        "o4": (("c3", "u2", 13840, "Mogi-Guaçu", "SP"), [], 1),
        "o5": (("c9", None, None, None, None), [1], 0),
        "o6": (("c4", "u4", 20000, None, "RJ"), [1], 2),
    }
    purchased_at = datetime(2018, 3, 1)
    estimated_delivery = datetime(2018, 3, 10)
    assert documents["o4"][0] == (
        "unavailable",
        purchased_at,
        None,
        None,
        estimated_delivery,
    )
    assert documents["o4"][3] == ((1, "credit_card", 2, 15.0),)


def test_kpis(loaded):
    assert {
        name: collect_rows(kpi) for name, kpi in kpis.all_kpis(loaded.read()).items()
    } == {
        "revenue_by_category": [
            ("toys", 165.0, 2),
            ("books", 66.5, 2),
            ("unknown", 38.25, 2),
        ],
        "revenue_by_state": [("SP", 217.5), ("RJ", 44.0), (None, 8.25)],
        "avg_delivery_delay": [(-0.5,)],
        "repeat_customer_rate": [(20.0,)],
        "payment_mix": [
            ("credit_card", 4, 210.0, 50.0),
            ("voucher", 2, 32.5, 25.0),
            ("boleto", 1, 30.0, 12.5),
            (None, 1, 4.0, 12.5),
        ],
    }
    assert collect_rows(kpis.repeat_customer_rate(loaded.read(), key="unique_id")) == [
        (50.0,)
    ]


@pytest.mark.parametrize("ranking", [kpis.revenue_by_category, kpis.revenue_by_state])
def test_limit(loaded, ranking):
    assert ranking(loaded.read(), limit=2).count() == 2
    with pytest.raises(ValueError, match="at least 1"):
        ranking(loaded.read(), limit=0)


def test_dashboard_matches_individual_kpis(spark, awkward_dir):
    orders = read_orders(spark, awkward_dir)
    expected = {}
    for name, kpi_df in kpis.all_kpis(orders, limit=4).items():
        dimension = next(
            (column for column, dtype in kpi_df.dtypes if dtype == "string"), None
        )
        for row in kpi_df.toArrow().to_pylist():
            label = row.pop(dimension, None)
            expected |= {(name, label, metric): value for metric, value in row.items()}
    assert {
        row[:3]: row[3] for row in to_sorted_rows(kpi_dashboard(orders, limit=4))
    } == expected


def test_store_summary(loaded):
    summary = {
        month.month: metrics
        for month, *metrics in to_sorted_rows(store_summary(loaded.read()))
    }
    assert summary == {
        1: [1, 2, 3, 132.5],
        2: [2, 2, 2, 85],
        3: [2, 1, 1, 8.25],
        4: [1, 1, 2, 44],
    }


def test_logs_rejects_and_keeps_first_duplicate_in_sort_order(tmp_path, old_store):
    source = write_csv_export(
        tmp_path,
        customers=SOURCES["customers"] + "SP,c1,u0,99999,santos\n",
        orders=SOURCES["orders"] + "NA,c2,created,,,,\n",
    )
    report = full_refresh(source, old_store)
    assert (report.joined_rows, report.documents_stored, report.documents_rejected) == (
        9,
        6,
        3,
    )
    assert to_sorted_rows(reject_log(old_store).read()) == [
        ("o1", "duplicate_in_batch", 2, 1),
        ("o2", "duplicate_in_batch", 2, 1),
        (None, "missing_id", 1, 1),
    ]
    assert get_sorted_ids(old_store) == ["o1", "o2", "o3", "o4", "o5", "o6"]
    assert old_store.find(city="Santos").count() == 2


def test_empty_export_truncates_store(tmp_path, old_store):
    headers = {source: text.splitlines()[0] for source, text in SOURCES.items()}
    assert (
        full_refresh(write_csv_export(tmp_path, **headers), old_store).joined_rows == 0
    )
    assert get_sorted_ids(old_store) == []
    assert kpi_dashboard(old_store.read()).collect() == []


@pytest.mark.parametrize(
    ("source", "line", "message"),
    [
        ("order_items", "o1,,p1,1,1", "order_item_id must be a number, found no value"),
        ("order_items", ",1,p1,12d,1", "price must be a number, found 12d"),
        ("payments", "o9,1,boleto,inf,1", "payment_installments must be a number"),
        ("payments", "o1,3000000000,boleto,1,1", "payment_sequential must be a number"),
        ("orders", "o7,c1", "FAILED_READ_FILE"),
    ],
)
def test_malformed_row_fails_without_modifying_store(
    tmp_path, loaded, source, line, message
):
    original_manifest = loaded.table.manifest()
    with pytest.raises(Exception, match=message):
        full_refresh(
            write_csv_export(tmp_path, **{source: SOURCES[source] + line}), loaded
        )
    assert loaded.table.manifest() == original_manifest
    assert loaded.table.unused_folders() == []


def test_read_fails_on_missing_source_ambiguous_source_or_missing_column(
    spark, tmp_path
):
    source = write_csv_export(tmp_path, payments=None)
    (tmp_path / "orders_backup.csv").write_text(SOURCES["orders"])
    for name, message in {
        "payments": "none",
        "orders": "backup",
        "products": "weight",
    }.items():
        with pytest.raises(ExportError, match=message):
            source.read(spark, name)
    explicit_source = CsvExport(source.folder, {"orders": "orders_backup.csv"})
    assert explicit_source.read(spark, "orders").count() == 6


def test_reads_spreadsheet_csv_with_bom_crlf_and_trailing_commas(
    spark, tmp_path_factory
):
    plain = write_csv_export(tmp_path_factory.mktemp("plain"))
    csv_with_bom = "\ufeff" + SOURCES["customers"].replace("\n", ",,\r\n") + "\r\n"
    spreadsheet = write_csv_export(
        tmp_path_factory.mktemp("spreadsheet"), customers=csv_with_bom
    )
    assert_same_rows(
        spreadsheet.read(spark, "customers"), plain.read(spark, "customers")
    )


def test_large_file_is_partitioned_even_with_multiline_rows(spark, tmp_path):
    split_session = spark.newSession()
    split_session.conf.set("spark.sql.files.maxPartitionBytes", "40")
    quoted_csv = (
        SOURCES["customers"] + '"RJ",c6,"",,"a ""b"", c\\"\n\nRJ,c7,u7,1,12" lane \n'
    )
    source = write_csv_export(
        tmp_path,
        customers="\ufeff" + quoted_csv.replace("\n", "\r\n"),
        orders=SOURCES["orders"] + "o7,c1\n",
    )
    skipped_columns = ["product_description", "product_weight_g"]
    for name in ("customers", "products"):
        df = source.read(split_session, name, skipped_columns)
        assert_same_rows(df, source.read(spark, name, skipped_columns))
        assert df.select(spark_partition_id()).distinct().count() > 1
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        source.read(split_session, "orders", skip=["order_status"]).collect()


def test_part_files_with_different_column_order_are_read_by_name(spark, tmp_path):
    parts_dir = tmp_path / "products.csv"
    parts_dir.mkdir()
    (parts_dir / "a.csv").write_text("product_id,product_category_name\np1,toys\n")
    (parts_dir / "b.csv").write_text("product_category_name,product_id\nbooks,p2\n")
    skipped_columns = ["product_description", "product_weight_g"]
    products = CsvExport(str(tmp_path)).read(spark, "products", skipped_columns)
    assert to_sorted_rows(products) == [("p1", "toys"), ("p2", "books")]


def test_interrupted_load_preserves_store_and_can_be_retried(
    tmp_path, old_store, loaded, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    source = write_csv_export(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish_text", interrupt)
        full_refresh(source, old_store)
    assert old_store.table.unused_folders()
    assert get_sorted_ids(old_store) == ["old"]

    full_refresh(source, old_store)
    assert_same_rows(old_store.read(), loaded.read())


def test_dirty_tables_round_trip_through_csv_and_load_matches_sql(
    strained, awkward_dir, tmp_path
):
    for name in Export._fields:
        df = read_table(strained, awkward_dir, f"raw_{name}")
        write_csv(
            df.select(*sorted(df.columns)).repartition(3), f"{tmp_path}/in/{name}.csv"
        )
    landed = CsvExport(f"{tmp_path}/in").land(strained, f"{tmp_path}/landed")
    for csv_df, parquet_df in zip(landed, read_export(strained, awkward_dir)):
        assert_same_rows(csv_df, parquet_df)

    profile = {row[:2]: row[2:] for row in to_sorted_rows(profile_export(landed))}
    for name, df in landed.by_table_name().items():
        for column, values in df.toArrow().to_pydict().items():
            non_null = [value for value in values if value is not None]
            char_count = (
                sum(map(len, non_null)) if isinstance(non_null[0], str) else None
            )
            counts = (len(values), values.count(None), len(set(non_null)))
            assert profile[name, column] == (*counts, char_count)

    _, report = load_and_report(strained, f"{tmp_path}/in", f"{tmp_path}/store")
    assert_matches_sql(
        report, all_statements("loaded_documents")["kpi_dashboard"], awkward_dir
    )
    stored_df = OrderStore(strained, tmp_path / "store").read()
    assert_matches_sql(stored_df, with_views("FROM loaded_documents"), awkward_dir)


@pytest.mark.usefixtures("spark")
def test_command_line(tmp_path, awkward_dir, capsys):
    store_args = ["--store", str(tmp_path / "store")]
    with pytest.raises(SystemExit, match="nothing has been loaded"):
        main(["dashboard", *store_args])

    main(
        [
            "run",
            "--source",
            write_csv_export(tmp_path).folder,
            *store_args,
            "--limit",
            "1",
        ]
    )
    stdout = capsys.readouterr().out
    assert "6 joined rows, 6 documents stored, 0 rejected" in stdout
    assert "toys" in stdout and "books" not in stdout

    main(["find", *store_args, "--state", "SP", "--category", "books"])
    stdout = capsys.readouterr().out
    assert "|o1 " in stdout and "|o6 " not in stdout

    main(["job", "revenue_by_state", "--data", awkward_dir, "--set", "limit=2"])
    assert (
        sum(line.startswith("|") for line in capsys.readouterr().out.splitlines()) == 3
    )


def test_find_writes_all_matches_beyond_display_limit(spark, tmp_path, awkward_dir):
    store = working_copy(spark, awkward_dir)
    main(
        [
            "find",
            "--store",
            store.root,
            "--state",
            "VQ",
            "--result",
            f"{tmp_path}/found",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/found").count()
        == store.find(state="VQ").count()
        > 50
    )
