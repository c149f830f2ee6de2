"""Tests for the batch jobs, exports and CLI. All personal data and malformed files are synthetic."""

import json
import math
from pathlib import Path

import pytest
from pyspark.sql.functions import format_string

from tallyhouse.cli import main
from tallyhouse.dashboard.requests import answer_requests
from tallyhouse.dataset import SalesData
from tallyhouse.intake.exports import load_exports
from tallyhouse.plain_sql import load_sql
from tallyhouse.plans import queries
from tallyhouse.plans.cleaning_job import read_clean_tables, run_cleaning
from tallyhouse.plans.consolidation import consolidate_orders
from tallyhouse.plans.exports import sample_customers
from tallyhouse.plans.full_refresh import FullRefresh
from tallyhouse.plans.repair_job import run_repair
from tallyhouse.plans.reporting_job import ReportingAudit, run_reporting
from tallyhouse.schemas import REPORT_REQUESTS, REPORTS
from tallyhouse.sources.csv_files import EmptyInputError, IncompleteInputError
from tallyhouse.sources.report_store import MissingReportError, ReportStore
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.datasets import FEED_START, create_dataframe, write_tables
from tests.stops import stopped_before_commit_of

RAW_FILES = {
    "customers.csv": (
        "name,customer_id,email,region,signup_date\n"
        "Bo,C2,bo@host.example,,never\n Ann ,C1,none,North,1/2/2024\nAnne,C1,,South,2023-01-01\n"
    ),
    "orders.csv": (
        "order_id,customer_id,product,amount,order_date,status\n"
        "O1,C1,Wok,10,2024-01-05,done\nO2,C2,Wok,NA,06-30-2024,Done\nO3,C2,Wok,oops,soon,done\n"
        "O4,C9,Hat,4,soon,lost\n,,Wok,,,\n"
    ),
    "products.csv": "product_id,product_name,category,unit_price\nP1,Wok,Home,9.5\nP2,Wok,NA,\n",
}


@pytest.fixture
def root(tmp_path):
    (tmp_path / "raw").mkdir()
    for name, text in RAW_FILES.items():
        (tmp_path / "raw" / name).write_text(text)
    return tmp_path


def read_output_lines(folder):
    return [
        line
        for part in sorted(folder.glob("part-*"))
        for line in part.read_text().splitlines()[1:]
    ]


def test_cleaning_and_reporting_write_tables_and_return_audit_metrics(spark, root):
    cleaning_audit = run_cleaning(spark, f"{root}/raw", f"{root}/clean")
    assert list(cleaning_audit.customers.counters.values()) == [3, 2, 1, 1, 1]
    assert list(cleaning_audit.orders.counters.values()) == [5, 4, 1, 0, 1]
    assert list(cleaning_audit.orders.nulls_before.values()) == [1, 1, 0, 2, 1, 1]
    assert list(cleaning_audit.orders.nulls_after.values()) == [0, 0, 0, 0, 2, 1]
    assert cleaning_audit.unreadable_dates == 3
    assert sorted(read_output_lines(root / "clean/unreadable_dates")) == [
        "customers,never,1",
        "orders,soon,2",
    ]
    assert read_output_lines(root / "clean/customers_clean") == [
        "C1,Ann,none,North,2024-02-01,false",
        "C2,Bo,bo@host.example,Unknown,,true",
    ]

    reporting_audit = run_reporting(
        spark, f"{root}/clean", f"{root}/raw", f"{root}/reports"
    )
    assert reporting_audit == ReportingAudit(4, 4, 7, 1, 1, "2024-06-30", "2024-04-01")
    version_dir = Path(
        ReportStore(spark, f"{root}/reports").path("top_customers")
    ).parent
    assert read_output_lines(version_dir / "monthly_revenue") == [
        "2024-01,20.0",
        "2024-06,20.0",
    ]
    assert read_output_lines(version_dir / "top_customers") == [
        "C2,Bo,Unknown,40.0,false",
        "C1,Ann,North,20.0,true",
    ]
    assert read_output_lines(version_dir / "category_performance") == [
        "Home,30.0,10.0,3"
    ]


@pytest.mark.parametrize(("header_end", "record_end"), [("\n", "\r\n"), ("\r\n", "\n")])
def test_blank_lines_and_mixed_line_endings_do_not_affect_values(
    spark, root, header_end, record_end
):
    header, *records = RAW_FILES["customers.csv"].splitlines()
    (root / "raw/customers.csv").write_bytes(
        f" \n{header}{header_end}{record_end.join(records)}{record_end}".encode()
    )
    run_cleaning(spark, f"{root}/raw", f"{root}/clean")
    assert [
        line.split(",")[4] for line in read_output_lines(root / "clean/customers_clean")
    ] == ["2024-02-01", ""]


def test_requests_are_served_from_latest_committed_version(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path / "reports"))
    requests = [
        (i, name, None, None, None)
        for i, name in enumerate(["monthly_revenue", "top_customers", "x"])
    ]

    def publish(month):
        rows = {"monthly_revenue": [(month, 1.0)]}
        store.save(
            {
                name: create_dataframe(spark, rows.get(name, []), schema)
                for name, schema in REPORTS.items()
            }
        )

    def get_responses():
        return sorted(
            row[:4]
            for row in collect_rows(
                answer_requests(
                    create_dataframe(spark, requests, REPORT_REQUESTS), store.folder
                )
            )
        )

    with pytest.raises(MissingReportError):
        get_responses()
    publish("2024-01")
    with stopped_before_commit_of("reports"):
        publish("2024-02")
    assert get_responses() == [
        (0, 1, "ok", "2024-01"),
        (1, 0, "empty_report", None),
        (2, 0, "unknown_report", None),
    ]
    publish("2024-03")
    assert collect_rows(store.load("monthly_revenue")) == [("2024-03", 1.0)]


def test_exports_are_loaded_only_if_all_are_well_formed(spark, root):
    (root / "raw/products.csv").write_text(RAW_FILES["products.csv"] + 'P3,"Hat')
    with pytest.raises(Exception, match="never closed"):
        load_exports(spark, f"{root}/raw", f"{root}/data")
    assert not (root / "data").exists()
    (root / "raw/products.csv").write_text(
        "note,unit_price,category,product_name,product_id\n,NaN,NA, Hat,P3\n,,,,"
    )
    assert load_exports(spark, f"{root}/raw", f"{root}/data") == dict(
        orders=(5, 6), customers=(3, 5), products=(2, 5)
    )
    assert_same_rows(
        SalesData(spark, f"{root}/data").raw_products,
        [("P3", " Hat", None, None), (None,) * 4],
    )


def test_consolidation_cleans_four_sources_as_one_table(spark, tmp_path):
    def make_order(order_id, amount):
        return order_id, None, "Wok", amount, None, None

    csv_text = (
        "order_id,customer_id,product,amount,order_date,status\nO1,,Wok,30\n,,Wok,900"
    )
    updates = [
        (1, make_order("O1", "800")),
        (2, make_order("O1", "10")),
        (2, make_order("O1", "10")),
        (3, make_order("NA", "700")),
    ]
    tables = {
        "orders_raw": [
            make_order("O1", "1000"),
            make_order("O2", "20"),
            make_order("NA", "600"),
        ],
        "order_updates": [
            (update_id, FEED_START, FEED_START, *fields)
            for update_id, fields in updates
        ],
        "order_files": [
            (7, "b.csv", csv_text),
            (5, "a.csv", csv_text),
            (6, "c.csv", None),
        ],
        "web_orders": [make_order("O1", None)] * 2,
    }
    data = SalesData(spark, write_tables(tmp_path, **tables))
    counts = consolidate_orders(
        data.raw_orders,
        data.order_updates,
        data.order_files,
        data.web_orders,
        str(tmp_path),
    )
    assert counts == {"export": (2, 1), "feed": (1, 1), "shop": (2, 1), "web": (2, 2)}
    assert read_output_lines(tmp_path / "rejected_files") == ["6,c.csv,missing"]
    assert sorted(read_output_lines(tmp_path / "orders_clean")) == [
        "export,O2,,Wok,20.0,,,,,",
        "feed,O1,,Wok,10.0,,,,2,",
        "shop,O1,,Wok,30.0,,,,,5",
        *["web,O1,,Wok,20.0,,,,,"] * 2,
    ]


def test_repair_fixes_join_keys_and_deduplicates_only_orders_with_ids(spark, tmp_path):
    orders = [
        ("O1", "C1", "Teapot"),
        ("O1", " c1", "Teapot"),
        ("O1", "C1", "Teapto"),
        ("O1", "c1", "Sofa"),
    ]
    orders += [(None, "C9", None)] * 2
    tables = {
        "orders_raw": [(*order, "5", None, None) for order in orders],
        "customers_raw": [
            (customer_id, None, None, None, None) for customer_id in ("c1", "C1", None)
        ],
        "products": [("P1", "Teapot", "Home", 1.0)],
    }
    data = SalesData(spark, write_tables(tmp_path, **tables))
    repaired_df = run_repair(
        data.orders, data.customers, data.products, str(tmp_path / "repair")
    )
    expected = [
        ("O1", "C1", "Teapot", 3, True, True),
        ("O1", "c1", "Sofa", 1, False, False),
    ]
    expected += [(None, "C9", None, 1, False, False)] * 2
    assert_same_rows([row[:3] + row[7:] for row in collect_rows(repaired_df)], expected)
    expected_replacements = [
        ("customer_id", " c1", 1, "C1"),
        ("product", "Teapto", 1, "Teapot"),
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "repair/replacements")), expected_replacements
    )


@pytest.mark.parametrize(
    "command", [["merge", "orders"], ["stream", "clean_orders"]], ids=" ".join
)
def test_cli_persists_state_between_runs(spark, tmp_path, command):
    data_dir = write_tables(tmp_path / "data")
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    for batch_id in (1, 2):
        update = (batch_id, FEED_START, FEED_START, f"O{batch_id}", *[None] * 5)
        batch_path = Path(
            write_tables(tmp_path / f"batch{batch_id}", order_updates=[update]),
            "order_updates.parquet",
        )
        (landing_dir / f"{batch_id}.parquet").write_bytes(batch_path.read_bytes())
        input_path = str(batch_path if "merge" in command else landing_dir)
        assert (
            main(
                [
                    *command,
                    data_dir,
                    input_path,
                    f"{tmp_path}/state",
                    "--out",
                    f"{tmp_path}/out{batch_id}",
                ]
            )
            == 0
        )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out2").select("order_id"), [("O1",), ("O2",)]
    )


@pytest.mark.parametrize("opening", ["", " \n"])
def test_invalid_input_writes_no_output(spark, root, opening):
    (root / "raw/orders.csv").write_text(
        opening + RAW_FILES["orders.csv"].splitlines()[0]
    )
    with pytest.raises(EmptyInputError):
        FullRefresh(spark, str(root)).run()
    with pytest.raises(FileNotFoundError):
        run_reporting(spark, f"{root}/clean", f"{root}/raw", f"{root}/reports")
    assert [path.name for path in root.iterdir()] == ["raw"]


def test_partially_written_table_is_rejected(spark, tmp_path):
    (tmp_path / "customers_clean/_temporary").mkdir(parents=True)
    with pytest.raises(IncompleteInputError):
        read_clean_tables(spark, str(tmp_path))


def test_refresh_reruns_only_stale_stages(spark, root):
    def run_refresh(**options):
        return [
            stage
            for stage, executed in FullRefresh(spark, str(root)).run(**options).items()
            if executed
        ]

    assert FullRefresh(spark, str(root)).clean()
    assert run_refresh() == ["reporting"]
    assert run_refresh() == []
    inventory = collect_rows(FullRefresh(spark, str(root)).inventory())

    next((root / "clean/orders_clean").glob("part-*")).write_text(
        "order_id,customer_id,pro"
    )
    assert run_refresh() == ["cleaning", "reporting"]
    (root / "raw/products.csv").write_text(
        RAW_FILES["products.csv"] + "P3,Unsold,Home,1\n"
    )
    assert run_refresh() == ["reporting"]
    assert run_refresh(rebuild=True) == ["cleaning", "reporting"]
    assert_same_rows(FullRefresh(spark, str(root)).inventory(), inventory)


def test_cli_refreshes_and_serves_view(spark, root, capsys):
    view_args = ["view", f"{root}/reports", "top_customers"]
    assert main(view_args) == 1
    assert "run the reporting job first" in capsys.readouterr().err
    assert main(["refresh", str(root)]) == 0
    assert (
        main([*view_args, "--search", "AN", "--out", f"{root}/v", "--format", "json"])
        == 0
    )
    (part,) = (root / "v").glob("part-*")
    assert json.loads(part.read_text())["customer_id"] == "C1"


def test_extract_contains_all_orders_for_sampled_customers(spark, sample_dir):
    extract = collect_rows(queries.customer_sample_extract(spark, sample_dir))
    sampled_ids = {row[1] for row in extract}
    assert sampled_ids and None not in sampled_ids
    assert_same_rows(
        extract,
        [
            row
            for row in run_sql(sample_dir, load_sql("clean_orders"))[1]
            if row[1] in sampled_ids
        ],
    )


def test_sampling_selects_ten_percent_of_each_id_range_independently_of_other_rows(
    spark,
):
    def sample_id_range(start, end):
        ids_df = spark.range(start, end).select(
            format_string("C%09d", "id").alias("customer_id")
        )
        return set(collect_rows(sample_customers(ids_df)))

    lower = sample_id_range(0, 10_000)
    upper = sample_id_range(10_000, 20_000)
    assert all(
        abs(len(sample) - 1000) <= 4 * math.sqrt(10_000 * 0.1 * 0.9)
        for sample in (lower, upper)
    )
    assert sample_id_range(0, 20_000) == lower | upper
