"""CSV exports: text comes back unchanged and damaged records are set aside (files made up for the test)."""

from decimal import Decimal

import pytest

from tillstar.sources.exports import MissingColumnError, import_exports

HEADER = "product_id,name,category,brand,cost_price,selling_price,stock,supplier"


def _export(folder, **files):
    path = folder / "shop exports" / "products.csv"
    path.mkdir(parents=True)
    for name, text in files.items():
        (path / f"{name}.csv").write_bytes(text.encode())
    return str(path.parent)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_text_is_unchanged(spark, tmp_path, end):
    rows = [HEADER, '1,"  a ""b"", c\t",,"",1.50,2,3, é ', '2,"two\nlines\rand\r\nmore",#x,\\,,,,']
    got = import_exports(spark, _export(tmp_path, a="".join(r + end for r in rows)), str(tmp_path / "out"), ("products",))
    assert [tuple(r) for r in got.products().orderBy("product_id").collect()] == [
        ("1", '  a "b", c\t', None, "", Decimal("1.50"), Decimal(2), 3, " é "),
        ("2", "two\nlines\rand\r\nmore", "#x", "\\", None, None, None, None)]
    assert got.quarantine(("products",)).count() == 0


def test_damaged_records_are_set_aside(spark, tmp_path):
    bad = ["2,b,c,d,1,2,3", "3,b,c,d,1,2,3,e,f", "4,b,c,d,1x,2,three,e", '5,"b\nb",c,d,1,2,3.5,e']
    got = import_exports(spark, _export(tmp_path, a="\n".join([HEADER, "1,b,c,d,1,2,3,e", *bad]) + "\n"),
                         str(tmp_path / "out"), ("products",))
    # Also when the damaged column isn't asked for.
    assert [r.product_id for r in got.products().select("product_id").collect()] == ["1"]
    found = {r.record: (r.table, r.file.rsplit("/", 1)[1], r.reason) for r in got.quarantine(("products",)).collect()}
    few, amounts = "wrong number of fields", "cost_price is not decimal(18,2), stock is not int"
    assert found == {record: ("products", "a.csv", reason)
                     for record, reason in zip(bad, (few, few, amounts, "stock is not int"))}


def test_columns_are_found_by_name(spark, tmp_path):
    turned = ",".join(reversed(HEADER.split(",")))
    path = _export(tmp_path, a=f"{HEADER}\n1,b,c,d,1,2,3,e\n", b=f"note,{turned}\nhello,e,3,2,1,d,c,b,2\n", c=f"{HEADER}\n")
    got = import_exports(spark, path, str(tmp_path / "out"), ("products",)).products().orderBy("product_id").collect()
    assert [tuple(r) for r in got] == [(i, "b", "c", "d", Decimal(1), Decimal(2), 3, "e") for i in ("1", "2")]


def test_missing_column_fails(spark, tmp_path):
    path = _export(tmp_path, a=f"{HEADER}\n", b="product_id,name\n1,b\n")
    with pytest.raises(MissingColumnError, match="b.csv lacks category, brand"):
        import_exports(spark, path, str(tmp_path / "out"), ("products",))
    assert not (tmp_path / "out").exists()
