"""Seeding the city table from the seed list."""

from __future__ import annotations

import tempfile

from isotherm.plans.catalog import seed_lines
from isotherm.sources.seed import read_seed_csv


def test_csv_seed_lines_and_outcomes(spark):
    # A made-up seed file with a repeated line, a blank name and a missing coordinate.
    folder = tempfile.mkdtemp(prefix="seed-")
    with open(f"{folder}/cities_seed.csv", "w", encoding="utf-8") as fh:
        fh.write("name,country,lat,lon\n"
                 "Gdańsk,PL,54.35,18.65\n"
                 " Łódź ,PL,51.76,19.46\n"
                 "Gdańsk,PL,54.35,18.65\n"
                 ",PL,50.0,20.0\n"
                 "Opole,PL,,17.9\n"
                 "gdańsk,PL,54.35,18.65\n")
    seed = read_seed_csv(spark, f"{folder}/cities_seed.csv")
    assert [r["line_no"] for r in seed.orderBy("line_no").collect()] == [2, 3, 4, 5, 6, 7]
    accepted, rejected = seed_lines(seed)
    got = [(r["city_id"], r["name"], r["line_no"]) for r in accepted.orderBy("city_id").collect()]
    assert got == [(1, "Gdańsk", 2), (2, " Łódź ", 3), (3, "gdańsk", 7)]
    assert sorted((r["line_no"], r["reason"]) for r in rejected.collect()) == [
        (4, "duplicate_name_country"), (5, "incomplete"), (6, "incomplete")]


def test_incomplete_line_does_not_block_a_later_complete_one(spark):
    seed = spark.createDataFrame([(2, "Opole", "PL", None, 17.9), (3, "Opole", "PL", 50.7, 17.9)],
                                 "line_no BIGINT, name STRING, country STRING, lat DOUBLE, lon DOUBLE")
    accepted, rejected = seed_lines(seed)
    assert [(r["city_id"], r["line_no"]) for r in accepted.collect()] == [(1, 3)]
    assert [(r["line_no"], r["reason"]) for r in rejected.collect()] == [(2, "incomplete")]
