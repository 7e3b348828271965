"""Files as delivered: rows take their order from file and line, sheets their columns from labels."""

import datetime as dt

import pytest

from productmaster.plans.delivered import master_from_files
from productmaster.plans.master import build_master
from productmaster.plans.trade_history import merge_deliveries
from productmaster.sources.delivered import MOST_CELLS, read_sheets
from productmaster.sources.tables import Tables, read_catalog
from tests.fixtures import catalog_row, eight_row_example, write_delivery

# Made-up files, written by hand as a spreadsheet program would.
HEADER = ["market", "feed_month", "received_at", "partnum", "ptitle", "qtyamount", "volumeprice", "curr", "units", "level2", "level3",
          "level4", "unspsccode", "eclass", "productimage", "pagelink", "productweight", "keywords"]


def quoted(value):
    text = "" if value is None else str(value)
    return '"' + text.replace('"', '""') + '"' if set(text) & set('",\n\r') else text


def write_files(folder, rows, cuts, newline="\n"):
    """Catalog rows without row_ord in one file per stretch between ``cuts``."""
    folder.mkdir()
    for n, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        lines = [",".join(map(quoted, values)) for values in (HEADER, *(r[1:] for r in rows[a:b]))]
        (folder / f"part-{n:03}.csv").write_bytes(newline.join([*lines, ""]).encode())


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("cuts, newline", [([3], "\n"), ([1, 2, 5, 7], "\r\n"), ([], "\n")])
def test_master_is_the_same_without_an_order_column(spark, tmp_path, cuts, newline):
    catalog, _ = eight_row_example()
    catalog += [catalog_row(8, " H", 1, 2.0, "Optics", "Lens", "0011", title='3" lens,\n"new"'), catalog_row(9, "A", 1, 1.0, "Cables", "Patch", "222")]
    root = write_delivery(spark, str(tmp_path), catalog)
    write_files(tmp_path / "files", catalog, cuts, newline)
    (tmp_path / "sheets").mkdir()
    (tmp_path / "sheets" / "a.csv").write_text("nothing but a banner\n")
    tables = Tables(spark, root)
    built = master_from_files(spark, str(tmp_path / "files"), str(tmp_path / "sheets"), tables.crosswalk(), tables.unit_dialects(), str(tmp_path / "out"))
    want = build_master(spark, root)
    assert built.schema.names == want.schema.names and rows_of(built) == rows_of(want)
    assert {r["unspsc"] for r in built.where("item_id = ' H'").collect()} == {"0011"}


def test_parquet_files_without_an_order_column(spark, tmp_path):
    catalog, _ = eight_row_example()
    root = write_delivery(spark, str(tmp_path), catalog)
    path = str(tmp_path / "unnumbered")
    Tables(spark, root).raw_catalog().drop("row_ord").repartition(1).write.option("maxRecordsPerFile", 3).parquet(path)
    got = read_catalog(spark, path).orderBy("row_ord").collect()
    assert [r["partnum"] for r in got] == [c[4] for c in catalog] and len({r["row_ord"] for r in got}) == len(catalog)


def test_sheets_with_banner_and_moved_columns(spark, tmp_path):
    folder = tmp_path / "sheets"
    for arrived, text in (
        ("2026-01-10T08:00:00.000001Z", 'Trade item list\nItem Number,Description,Commodity,ECCN \nA,"Lens, ""big""\nand round",0090, EAR99\nB,,0070\n'),
        ("2026-03-01T00:00:00Z", "ECCN ,Origin,Commodity,Item Number\r\n6A004,,0090,A\r\nn/a,DE,0071,B\r\n"),
    ):
        (folder / f"delivered_at={arrived.replace(':', '%3A')}").mkdir(parents=True)
        (folder / f"delivered_at={arrived.replace(':', '%3A')}" / "sheet.csv").write_bytes(text.encode())
    first, second = dt.datetime(2026, 1, 10, 8, 0, 0, 1), dt.datetime(2026, 3, 1)
    assert rows_of(merge_deliveries(read_sheets(spark, str(folder)), str(tmp_path / "history"))) == rows_of(
        spark.createDataFrame(
            [("A", first, second, "0090", " EAR99"), ("A", second, None, "0090", "6A004"), ("B", first, second, "0070", None), ("B", second, None, "0071", None)],
            "item_number string, valid_from timestamp, valid_to timestamp, commodity string, eccn string",
        )
    )


def test_codes_are_those_valid_at_publication(spark, tmp_path):
    months = [dt.date(2026, m, 1) for m in (1, 2, 3)]
    catalog = [catalog_row(n, "A", 1, 2.0, "Optics", month=m) for n, m in enumerate(months)]
    root = write_delivery(spark, str(tmp_path), catalog)
    write_files(tmp_path / "files", catalog, [])
    for arrived, code in (("2026-02-01T00:00:00Z", "first"), ("2026-03-31T23:59:59Z", "second")):
        (tmp_path / "sheets" / f"delivered_at={arrived.replace(':', '%3A')}").mkdir(parents=True)
        (tmp_path / "sheets" / f"delivered_at={arrived.replace(':', '%3A')}" / "x.csv").write_text(f"Commodity,ECCN ,Item Number\n01,{code},A\n")
    tables = Tables(spark, root)
    built = master_from_files(spark, str(tmp_path / "files"), str(tmp_path / "sheets"), tables.crosswalk(), tables.unit_dialects(), str(tmp_path / "out"))
    assert {r["feed_month"].month: r["eccn"] for r in built.collect()} == {1: None, 2: "first", 3: "second"}


def test_too_wide_lines_fail(spark, tmp_path):
    (tmp_path / "sheets").mkdir()
    (tmp_path / "sheets" / "a.csv").write_text(",".join("x" * (MOST_CELLS + 1)))
    with pytest.raises(Exception, match="more than"):
        read_sheets(spark, str(tmp_path / "sheets")).collect()
