"""Update files name what changed; applied in month order they give the full lists."""

import datetime as dt

from productmaster.plans.customer_lists import customer_product_lists
from productmaster.plans.customer_updates import customer_update_lists, update_files
from productmaster.schemas import FEED
from productmaster.sources.storage import SHEET_READ
from tests.fixtures import MONTH, catalog_row, write_delivery

MAY, JUNE = dt.date(2026, 5, 1), dt.date(2026, 6, 1)


def applied(spark, path):
    """Every full list, rebuilt from the update files alone."""
    held, lists = {}, {}
    files = update_files(spark, path)
    updates = {}
    for row in files.read().collect():
        updates.setdefault((row["dialect"], row["market"], row["feed_month"]), []).append(row)
    for key in sorted(tuple(r) for r in files.versions().select("dialect", *FEED).collect()):
        now = held.setdefault(key[:2], {})
        for row in updates.get(key, []):
            assert (row["SUPPLIER_AID"] in now) == (row["change"] != "added")
            if row["change"] == "removed":
                assert sum(v is not None for v in row) <= 5
                del now[row["SUPPLIER_AID"]]
            else:
                now[row["SUPPLIER_AID"]] = tuple(row)[1:63]
        lists[key] = set(now.values())
    return lists


def full_lists(spark, root, path):
    customer_product_lists(spark, root, path)
    lists = {}
    schema = update_files(spark, path).schema
    for row in spark.read.schema(schema[1:]).options(**SHEET_READ).csv(path).collect():
        lists.setdefault((row["dialect"], row["market"], row["feed_month"]), set()).add(tuple(row)[:62])
    return lists


def test_changes_between_versions(spark, tmp_path):
    march = [catalog_row(0, "A", 1, 2.0, "Optics"), catalog_row(1, "B", 1, 3.0, "Optics"), catalog_row(2, "C", 1, 4.0, "Optics", title='Post 1/2", 6\\'), catalog_row(10, " A ", 1, 2.0, "Optics"), catalog_row(3, None, 1, 5.0, "Optics")]
    may = [catalog_row(4, "A", 1, 2.0, "Optics", month=MAY), catalog_row(5, "B", 1, 3.5, "Optics", month=MAY), catalog_row(6, "D", 1, 4.0, "Optics", month=MAY)]
    june = [catalog_row(7, "A", 1, 2.0, "Optics", month=JUNE), catalog_row(8, "C", 1, 4.0, "Optics", month=JUNE)]
    other = [catalog_row(9, "A", 1, 2.0, "Optics", month=MAY, market="FR")]
    dialects = [("standard", "C62", "PCE"), ("north/south: 100%", "C62", "ST")]
    root = write_delivery(spark, str(tmp_path), march + may + june + other, dialects=dialects)
    path = str(tmp_path / "updates")
    want = {
        ("DE", MONTH, None, 5, 0, 0, 0), ("DE", MAY, MONTH, 1, 1, 3, 1), ("DE", JUNE, MAY, 1, 0, 2, 1), ("FR", MAY, None, 1, 0, 0, 0),
    }
    got = list(map(tuple, customer_update_lists(spark, root, path).collect()))
    assert sorted(got, key=str) == sorted([(d, *w) for d, *_ in dialects for w in want], key=str)
    assert applied(spark, path) == full_lists(spark, root, str(tmp_path / "lists"))
    # B keeps its price after all, so May's files shrink; the old ones are no longer read.
    calm = write_delivery(spark, str(tmp_path), [march[0], catalog_row(4, "A", 1, 2.0, "Optics", month=MAY)], dialects=dialects)
    again = customer_update_lists(spark, calm, path).where("feed_month = '2026-05-01'").collect()
    assert {tuple(r)[3:] for r in again} == {(MONTH, 0, 0, 0, 1)}
    assert update_files(spark, path).read().where("market = 'DE' and feed_month = '2026-05-01'").count() == 0


def test_updates_give_the_full_lists(spark, data_dir, tmp_path):
    root, path = str(data_dir / "sf0.001"), str(tmp_path / "updates")
    counts = customer_update_lists(spark, root, path).collect()
    assert applied(spark, path) == (lists := full_lists(spark, root, str(tmp_path / "lists")))
    assert {(r["dialect"], r["market"], r["feed_month"]): r["added"] + r["changed"] + r["unchanged"] for r in counts} == {k: len(v) for k, v in lists.items()}
