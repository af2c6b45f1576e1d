"""Reading tables under declared schemas and delivering reports as files."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from caresight.model import SCHEMAS
from caresight.plans import summaries
from caresight.sources import load_tables, read_report, write_report
from caresight.sources.tables import TableFormatError, read_table
from oracle import assert_same_rows, spark_rows


def _write_tables(t, folder, fmt):
    for name in SCHEMAS:
        write_report(t.table(name), os.path.join(folder, f"{name}.{fmt}"), fmt)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_tables_round_trip(spark, edge, scratch, fmt):
    _write_tables(edge, scratch, fmt)
    loaded = load_tables(spark, scratch, fmt)
    for name in SCHEMAS:
        assert loaded.table(name).schema == SCHEMAS[name]
        assert_same_rows(spark_rows(loaded.table(name)), spark_rows(edge.table(name)), name)


def test_parquet_and_csv_give_the_same_facts(spark, sf001, scratch):
    facts = load_tables(spark, sf001).clinic_stats
    write_report(facts, os.path.join(scratch, "clinic_stats.csv"), "csv")
    from caresight.sources import read_table

    csv_facts = read_table(spark, os.path.join(scratch, "clinic_stats.csv"), "clinic_stats", "csv")
    assert csv_facts.count() == facts.count()
    assert csv_facts.exceptAll(facts).count() == 0 and facts.exceptAll(csv_facts).count() == 0


def test_missing_table_fails(spark, edge, scratch):
    _write_tables(edge, scratch, "parquet")
    with pytest.raises(AnalysisException):
        load_tables(spark, os.path.join(scratch, "nowhere"))


def test_missing_parquet_column_fails(spark, scratch):
    path = os.path.join(scratch, "hospitals.parquet")
    spark.createDataFrame([("Hospital A",)], "hospital string").write.parquet(path)
    from caresight.sources import read_table

    with pytest.raises(TableFormatError):
        read_table(spark, path, "hospitals")


def test_wrong_parquet_type_fails(spark, scratch):
    path = os.path.join(scratch, "periods.parquet")
    spark.createDataFrame([(202301,)], "period bigint").write.parquet(path)
    from caresight.sources import read_table

    with pytest.raises(TableFormatError):
        read_table(spark, path, "periods")


def test_unreadable_csv_value_fails(spark, scratch):
    path = os.path.join(scratch, "patients.csv")
    with open(os.path.join(scratch, "p.csv"), "w") as fh:
        fh.write("patient_id,age_band,gender\n1,0-17,F\nnot-a-number,18-64,M\n")
    from caresight.sources import read_table

    with pytest.raises(Exception, match="(?i)malformed|parse|cast|FAILFAST"):
        read_table(spark, os.path.join(scratch, "p.csv"), "patients", "csv").collect()
    assert not os.path.exists(path)


def test_csv_missing_column_fails(spark, scratch):
    with open(os.path.join(scratch, "h.csv"), "w") as fh:
        fh.write("hospital\nHospital A\n")
    from caresight.sources import read_table

    with pytest.raises(Exception):
        read_table(spark, os.path.join(scratch, "h.csv"), "hospitals", "csv").collect()


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_write_report_round_trip_keeps_nulls_empty_text_and_accents(spark, scratch, fmt):
    schema = "hospital string, diagnosis string, total_admissions bigint"
    rows = [
        ("Hospital Évora — Polo Universitário", None, 3),
        ("Hospital A", "", None),
        ('Hospital "B", Norte', "linha 1\nlinha 2", 7),
        ("Hospital A", "", None),
    ]
    df = spark.createDataFrame(rows, schema)
    out = os.path.join(scratch, "report")
    write_report(df, out, fmt)
    back = read_report(spark, out, df.schema, fmt)
    assert sorted(spark_rows(back), key=str) == sorted(rows, key=str)


def test_write_report_replaces_existing_folder(spark, edge, scratch):
    out = os.path.join(scratch, "summary")
    report = summaries.hospital_diagnosis_summary(edge)
    write_report(report, out)
    write_report(report, out)
    assert read_report(spark, out, report.schema).count() == report.count()


def test_narrower_parquet_integers_widen_to_declared_bigint(spark, scratch):
    path = os.path.join(scratch, "patients.parquet")
    spark.createDataFrame([(1, "0-4", "F")], "patient_id int, age_band string, gender string").write.parquet(path)
    from caresight.sources import read_table

    df = read_table(spark, path, "patients")
    assert df.schema == SCHEMAS["patients"]
    assert df.collect()[0].patient_id == 1


def test_one_column_csv_keeps_null_rows(spark, scratch):
    rows = [(None,), ("Norte",), ("",), (None,)]
    df = spark.createDataFrame(rows, "region string")
    write_report(df, os.path.join(scratch, "one"), "csv")
    back = read_report(spark, os.path.join(scratch, "one"), df.schema, "csv")
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


def test_csv_table_without_a_declared_column_fails(spark, scratch):
    folder = os.path.join(scratch, "hospitals.csv")
    spark.createDataFrame([("Hospital A",)], "hospital string").write.option("header", True).csv(folder)
    with pytest.raises(TableFormatError):
        read_table(spark, folder, "hospitals", "csv")
