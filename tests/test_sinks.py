"""Sinks report the rows they wrote; dated writes replace only the days written; counted broadcasts."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakekit.sources.sinks import read_dated, write_dated, write_table


def _rows(spark, days):
    return spark.createDataFrame(
        [(i, y, m, d) for i, (y, m, d) in enumerate(days)], "v int, ano_raw int, mes_raw int, dia_raw int"
    )


def test_written_counts_and_day_replacement(spark, workdir):
    days = [(2025, 9, 1)] * 3 + [(2025, 9, 2)] * 2 + [(None, None, None)]
    assert write_table(_rows(spark, days), f"{workdir}/plain") == 6
    assert spark.read.parquet(f"{workdir}/plain").count() == 6
    assert write_dated(_rows(spark, days), f"{workdir}/dated") == 6
    again = _rows(spark, [(2025, 9, 2)] * 4)
    assert write_dated(again, f"{workdir}/dated") == 4
    back = read_dated(spark, f"{workdir}/dated")
    per_day = {(r.ano_raw, r.mes_raw, r.dia_raw): r["count"] for r in back.groupBy(*back.columns[1:]).count().collect()}
    assert per_day == {(2025, 9, 1): 3, (2025, 9, 2): 4, (None, None, None): 1}
    assert write_dated(again, f"{workdir}/dated", whole=True) == 4
    assert read_dated(spark, f"{workdir}/dated").count() == 4
