"""CSV files read by many tasks. All rows here are made up for the tests."""

import csv
import random

import pytest

from strata.sources.csv import read_feed_csv, split_good_and_bad


@pytest.fixture()
def small_blocks(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def write(path, rows, end="\n"):
    with open(path, "w", newline="") as out:
        csv.writer(out, lineterminator=end).writerows([["cid", "cntry"], *rows])


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_quoted_line_breaks_may_lie_in_any_block(spark, scratch, small_blocks, end):
    draw = random.Random(5)
    pieces = ["a", ",", '"', "\n", "\n\n", ' "', 'x,"', "long text " * 8, "\n" * 200]
    files = [[[f"{file}-{i}", "c" + "".join(draw.choices(pieces, [9, 3, 3, 3, 1, 1, 1, 1, .1], k=draw.randrange(6)))]
              for i in range(150)] for file in "AB"]
    for name, rows in zip("AB", files):
        write(f"{scratch}/{name}.csv", rows, end)
    read = read_feed_csv(spark, scratch, "erp_loc_a101")
    assert sorted((r["cid"], r["cntry"]) for r in read.collect()) == sorted(map(tuple, files[0] + files[1]))


def test_files_without_line_breaks_in_fields_are_split_without_a_shuffle(spark, scratch, small_blocks):
    rows = [[f"id{i}", 'Korea, "South"' if i % 3 else 'a 5" pipe'] for i in range(100)]
    write(f"{scratch}/a.csv", rows)
    read = read_feed_csv(spark, scratch, "erp_loc_a101")
    assert read.rdd.getNumPartitions() > 5
    assert "Exchange" not in read._jdf.queryExecution().toString()
    assert sorted((r["cid"], r["cntry"]) for r in read.collect()) == sorted(map(tuple, rows))


def test_bad_records_stay_whole(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as out:
        out.write('cid,cntry\n1,"two\nlines"\n2,x,"more\nfields"\n\n3,5" pipe\n4,"never closed\n5,y\n')
    good, bad = split_good_and_bad(read_feed_csv(spark, scratch, "erp_loc_a101"))
    assert sorted(map(tuple, good.collect())) == [("1", "two\nlines"), ("3", '5" pipe'), ("4", "never closed\n5,y")]
    assert [r["line"] for r in bad.collect()] == ['2,x,"more\nfields"']
