import pytest
from pyspark.sql.types import IntegerType, StructField, StructType

from tickvault.sources.commits import ALL, CommittedTable, ConcurrentWrite


@pytest.fixture()
def table(spark, scratch):
    made = CommittedTable(spark, scratch + "/t", StructType.fromDDL("id long, v string"), StructField("year", IntegerType()))
    made.create()
    return made


def rows(spark, *values):
    return spark.createDataFrame(values, "id long, v string, year int")


def stored(df):
    return sorted(tuple(r) for r in df.collect())


def test_commits_add_and_replace_partitions(spark, table):
    assert stored(table.read()) == []
    table.publish(table.stage(rows(spark, (1, "a", 2023), (2, "b", 2024))))
    table.publish(table.stage(rows(spark, (3, "c", 2024))))
    before = table.read()
    assert stored(before) == [(1, "a", 2023), (2, "b", 2024), (3, "c", 2024)]
    table.publish(table.stage(rows(spark, (2, "B", 2024), (3, "c", 2024))), [2024])
    assert stored(table.read()) == [(1, "a", 2023), (2, "B", 2024), (3, "c", 2024)]
    assert stored(table.read([2023])) == [(1, "a", 2023)]
    assert stored(before)[1] == (2, "b", 2024), "a reader keeps the state it started from"
    table.publish(table.stage(rows(spark, (9, "z", 2020))), ALL)
    assert stored(table.read()) == [(9, "z", 2020)]


def test_staged_rows_are_invisible_until_published(spark, table):
    staged = table.stage(rows(spark, (1, "a", 2023)))
    assert stored(table.read()) == []
    assert stored(table.staged_rows(staged)) == [(1, "a", 2023)]
    table.create()
    table.publish(staged)
    assert stored(table.read()) == [(1, "a", 2023)]


def test_of_two_writers_one_fails(spark, table):
    first, second = table.stage(rows(spark, (1, "a", 2023))), table.stage(rows(spark, (1, "b", 2023)))
    table.publish(second)
    with pytest.raises(ConcurrentWrite):
        table.publish(first)
    assert stored(table.read()) == [(1, "b", 2023)]
