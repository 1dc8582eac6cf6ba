"""Loading CSV exports without declared types."""

from quarry.sources.files import column_report, read_csv_inferred, write_csv
from quarry.session import scratch_path


def test_types_come_from_all_values(spark):
    rows = [("true", "1", "1", "9" * 19, None, "a, \"b\"\nc"), ("false", "-20", "2.5", "1", None, " "), (None, None, "1E-4", "2", None, "")]
    path = scratch_path(spark, "export")
    write_csv(spark.createDataFrame(rows, "flag string, n string, x string, big string, none string, words string"), path)
    found = read_csv_inferred(spark, path)
    assert [kind for _, kind in found.dtypes] == ["boolean", "bigint", "double", "double", "string", "string"]
    assert {r.words for r in found.collect()} == {"a, \"b\"\nc", " ", None}
    assert [(r.position, r.inferred_type, r.n_values, r.n_missing) for r in column_report(found).orderBy("position").collect()] == [
        (1, "boolean", 2, 1), (2, "long", 2, 1), (3, "double", 3, 0), (4, "double", 3, 0), (5, "string", 0, 3), (6, "string", 2, 1)]
