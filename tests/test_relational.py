"""The named relational operators on hand-built rows, NULLs and repeats included."""

from __future__ import annotations

from lakekit.operators import relational as R


def test_relational_operators(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, None, 5), (2, "b", 7)], "id int, t string, v int")
    assert R.rename_columns(df, {"t": "title", "missing": "x"}).columns == ["id", "title", "v"]
    assert R.project_alias(df, [("id", "id_data"), ("id", "id_filme")]).columns == ["id_data", "id_filme"]
    assert R.drop_columns(df, ["v", "missing"]).columns == ["id", "t"]
    assert R.filter_not_null(df, ["t", "v"]).count() == 1
    assert R.distinct_rows(df).count() == 3
    assert sorted(map(tuple, R.group_max(df, ["id"], "v").collect())) == [(1, None), (2, 7)]
    assert R.row_count(df).first().rows == 4
    catalog = spark.createDataFrame([("a", 90), ("A", 100), (None, 1)], "tituloPrincipal string, m int")
    joined = R.join_on_title(R.rename_columns(df, {"t": "title"}), catalog)
    assert sorted((r.id, r.m) for r in joined.collect()) == [(1, 90), (1, 90)]
