"""CSV files give back the values that were written; makes are told apart by letters alone."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from ridelens.functions.ratings import normalized_make
from ridelens.sources.tables import SchemaMismatch, csv_round_trip, read_table


def test_csv_returns_all_values(spark, scratch):
    values = ['A"b', 'a,"q",b', "back\\slash", "two\nlines", "", None, "  spaces ", '"', "é"]
    table = spark.createDataFrame(list(enumerate(values)), "id int, value string")
    got = csv_round_trip(spark, table, f"{scratch}/csv").collect()
    assert sorted(map(tuple, got)) == list(enumerate(values))


def test_makes_lose_all_surrounding_white_space(spark):
    makes = spark.createDataFrame([("Veltra\t",), (" veltra\n",), ("VELTRA",)], "make string")
    assert makes.select(normalized_make(F.col("make"))).distinct().count() == 1


def test_every_file_of_a_table_is_checked(spark, sf0001, scratch):
    drivers = read_table(spark, sf0001, "drivers")
    changed = {
        "missing": drivers.drop("vehicle_color"),
        "retyped": drivers.withColumn("vehicle_year", F.col("vehicle_year").cast("long")),
        "unexpected": drivers.withColumn("more", F.lit(1)),
    }
    for kind, other in changed.items():
        for first, second in ((drivers, other), (other, drivers)):
            folder = tempfile.mkdtemp(dir=scratch)
            first.coalesce(1).write.parquet(f"{folder}/drivers.parquet")
            second.coalesce(1).write.mode("append").parquet(f"{folder}/drivers.parquet")
            with pytest.raises(SchemaMismatch, match=kind):
                read_table(spark, folder, "drivers")
    drivers.repartition(3).write.parquet(f"{scratch}/drivers.parquet")
    assert read_table(spark, scratch, "drivers").count() == drivers.count()
