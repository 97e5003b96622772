import datetime

from cutpoint.sources.csv import column_types, describe_columns, import_csv, read_csv


def write(folder, *files):
    folder.mkdir()
    for i, lines in enumerate(files):
        (folder / f"part-{i}.csv").write_text("\n".join(lines) + "\n")
    return str(folder)


def test_types_come_from_the_whole_file(spark, tmp_path):
    """A value in the last file changes a column's type."""
    first = [",code,size,day,odd name,none,late"] + [f'{i},{i},{i}.0,2024-02-{i + 1:02d}, {i},NA,{i}' for i in range(9)]
    last = [",code,size,day,odd name,none,late", '9,10F,-1e3,2024-02-29," a, b",,7.5', "NA,NaN,,NA,NA,NaN,"]
    path = write(tmp_path / "csv", first, last)
    rows = [tuple(r) for r in import_csv(spark, path, str(tmp_path / "table")).collect()]
    assert rows == [
        (1, "row_id", "bigint", 10, 1, 10), (2, "code", "string", 10, 1, 10), (3, "size", "double", 10, 1, 10), (4, "day", "date", 10, 1, 10),
        (5, "odd name", "string", 10, 1, 10), (6, "none", "string", 0, 11, 0), (7, "late", "double", 10, 1, 10),
    ]
    row = spark.read.parquet(str(tmp_path / "table")).where("row_id = 9").first()
    assert tuple(row) == (9, "10F", -1000.0, datetime.date(2024, 2, 29), " a, b", None, 7.5)


def test_values_that_only_look_like_a_type(spark):
    columns = {
        "bigint": ["+1", "-9223372036854775808", "007"], "double": ["1", "9223372036854775808", ".5"], "date": ["2024-02-29", "1900-01-01", None],
        "string": ["1 ", "1", "2"], "day": ["2023-02-29", "2024-01-01", None], "hex": ["0x10", "1d", "Infinity"], "line": ["5\n", "6", "7"],
    }
    frame = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"`{c}` string" for c in columns))
    assert list(column_types(frame).values()) == ["bigint", "double", "date", *["string"] * 4]


def test_file_with_a_header_only(spark, tmp_path):
    path = write(tmp_path / "csv", ["a,b.c"])
    assert read_csv(spark, path).dtypes == [("a", "string"), ("b.c", "string")]
    assert [(r.n_values, r.n_missing) for r in import_csv(spark, path, str(tmp_path / "table")).collect()] == [(0, 0)] * 2


def test_columns_are_counted_without_copies_of_the_rows(spark, capsys):
    table = spark.createDataFrame([(1, "x", 0.0), (2, "x", -0.0), (3, None, None)], "id long, `a.b` string, size double")
    described = describe_columns(table)
    described.explain()
    assert "Expand" not in capsys.readouterr().out
    assert [tuple(r) for r in described.collect()] == [(1, "id", "bigint", 3, 0, 3), (2, "a.b", "string", 2, 1, 1), (3, "size", "double", 2, 1, 1)]
