"""Stored tables outlive broken and stopped loads. The deliveries are made up, and some are corrupted on purpose."""

from itertools import count

import pyarrow as pa
import pytest

from shelfline import Tables
from shelfline.jobs.transfer import load_drifted_files, load_landing_folder
from shelfline.jobs.workspace import Workspace
from shelfline.sources import files
from tests.builders import append_parquet_file, make_arrow_table, day, values

QUOTES_HEADER = "product_id,supplier_id,alt_unit_cost\n"


@pytest.fixture
def deliver(spark, tmp_path):
    """A workspace whose input is a new landing folder with the given CSV texts or Arrow tables. The store is shared."""
    numbers = count()

    def lay_out(**tables: str | pa.Table) -> Workspace:
        landing = tmp_path / f"landing{next(numbers)}"
        landing.mkdir()
        for name, content in tables.items():
            if isinstance(content, str):
                (landing / f"{name}.csv").write_text(content)
            else:
                append_parquet_file(landing, name, content)
        return Workspace(spark, str(landing), str(tmp_path / "store"))

    return lay_out


@pytest.mark.parametrize("job", [load_landing_folder, load_drifted_files])
def test_a_failed_load_leaves_the_old_rows_under_the_name_and_in_the_folder(
    spark, tmp_path, deliver, job
):
    def stored() -> list:
        readers = (
            spark.table(f"{job.__name__}.supplier_quotes"),
            Tables(spark, str(tmp_path / "store")).quotes,
        )
        return [values(rows, "product_id") for rows in readers]

    options = job.__name__, ["supplier_quotes"]
    job(deliver(supplier_quotes=QUOTES_HEADER + "old,S1,1\nold,S1,1\n"), *options)
    with pytest.raises(Exception, match="MALFORMED"):
        job(
            deliver(supplier_quotes=QUOTES_HEADER + "new,S1,1\nnew,S1,three\n"),
            *options,
        )
    assert stored() == [["old", "old"]] * 2
    assert len(list(tmp_path.glob("store/supplier_quotes*/*"))) == 1
    job(deliver(supplier_quotes=QUOTES_HEADER + "new,S1,3\n"), *options)
    assert stored() == [["new"]] * 2


@pytest.mark.parametrize("kind", ["parquet", "csv", "json"])
def test_a_failed_write_leaves_the_earlier_output_alone(spark, tmp_path, kind):
    write = {
        "parquet": files.write_parquet,
        "csv": files.write_csv,
        "json": files.write_report,
    }[kind]
    path = str(tmp_path / "result")
    earlier = write(spark.range(3), path)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write(spark.range(3, numPartitions=1).selectExpr("1 div id AS id"), path)
    assert values(earlier, "id") == [0, 1, 2] and [
        entry.name for entry in tmp_path.iterdir()
    ] == ["result"]
    assert values(write(earlier.selectExpr("id + 5 AS id"), path), "id") == [5, 6, 7]


def test_a_load_lists_its_tables_without_reading_them_back(spark, deliver, monkeypatch):
    def recording(frame, path):
        scanned.extend(frame.inputFiles())
        return files.write_report(frame, path)

    scanned = []
    sales = make_arrow_table("daily_sales", [{"customer_type": None}] * 2)
    monkeypatch.setattr("shelfline.jobs.workspace.write_report", recording)
    delivery = deliver(
        supplier_quotes=QUOTES_HEADER.replace("\n", ",pack.size\n")
        + 'P1,S1,1,\nP1,S1,1,\n,"",,4\n,,,\n',
        daily_sales=sales,
        products=make_arrow_table("products", []),
    )
    names = ["supplier_quotes", "daily_sales", "products", "warehouses"]
    listing = load_landing_folder(delivery, "listed", names)["loaded_tables"]
    assert not scanned
    assert listing.dtypes[2:] == [("row_count", "bigint"), ("null_cells", "bigint")]
    assert values(listing, *listing.columns) == [
        (
            "daily_sales",
            "parquet",
            2,
            sum(column.null_count for column in sales.columns),
        ),
        ("products", "parquet", 0, 0),
        ("supplier_quotes", "csv", 4, 8),
        ("warehouses", "missing", None, None),
    ]
    stored = spark.table("listed.supplier_quotes").collect()
    assert (len(stored), sum(row.count(None) for row in map(tuple, stored))) == (4, 8)
