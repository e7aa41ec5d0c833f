import pytest

from rushhour.operators.columns import normalize_columns
from rushhour.operators.locations import attach_locations, consolidate_catalogs, normalize_catalog, union_evolving, union_strict


def test_normalize_columns_renames_each_source(spark):
    df = spark.createDataFrame([(1, "-103.1", "20.1", "Av. Uno")], "Id long, LON string, Latitud string, avenida string")
    assert normalize_columns(df).columns == ["id", "Coordx", "Coordy", "avenida"]
    df2 = spark.createDataFrame([(1, -103.0, 20.0)], "location_id long, Longitud double, Latitud double")
    assert normalize_columns(df2).columns == ["id", "Coordx", "Coordy"]


def test_normalize_columns_raises_without_id(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "lon double, lat double")
    with pytest.raises(ValueError):
        normalize_columns(df)


def test_catalog_coordinates_are_lenient(spark):
    df = spark.createDataFrame([(1, "-104,06", " 19.5 "), (3000000000, "", "x"), (2, "0", None)], "id long, Coordx string, Coordy string")
    rows = sorted(normalize_catalog(df).collect(), key=lambda r: (r.id is None, r.id or 0))
    assert [tuple(r) for r in rows] == [(1, None, 19.5), (2, 0.0, None), (None, None, None)]


def test_consolidate_takes_first_source_per_coordinate(spark):
    a = spark.createDataFrame([(1, "-103.0", None), (1, "-103.5", None), (5, None, "20.5")], "id long, Coordx string, Coordy string")
    b = spark.createDataFrame([(1, -104.0, 20.0), (1, -99.0, 19.0), (5, -101.0, 21.0), (9, None, 22.0)], "location_id long, Longitud double, Latitud double")
    got = {r.id: (r.Coordx, r.Coordy) for r in consolidate_catalogs([a, b]).collect()}
    assert got == {1: (-103.5, 19.0), 5: (-101.0, 20.5), 9: (None, 22.0)}


def test_consolidate_does_not_depend_on_partitioning(spark):
    a = spark.createDataFrame([(i % 7, str(-100 - i), str(20 + i)) for i in range(50)], "id long, Coordx string, Coordy string")
    b = spark.createDataFrame([(i % 11, float(-90 - i), float(10 + i)) for i in range(50)], "location_id long, Longitud double, Latitud double")
    one = sorted(consolidate_catalogs([a.repartition(1), b.repartition(1)]).collect())
    many = sorted(consolidate_catalogs([a.repartition(7), b.repartition(5)]).collect())
    assert one == many


def test_attach_keeps_unknown_and_null_ids(spark):
    lines = spark.createDataFrame([(1,), (2,), (None,), (1,)], "id int")
    locs = spark.createDataFrame([(1, -103.0, 20.0)], "id int, Coordx double, Coordy double")
    rows = attach_locations(lines, locs).collect()
    assert len(rows) == 4
    assert sorted((r.id is None, r.id or 0, r.Coordx) for r in rows) == [(False, 1, -103.0), (False, 1, -103.0), (False, 2, None), (True, 0, None)]


def test_unions(spark):
    a = spark.createDataFrame([(1, "x")], "id int, s string")
    b = spark.createDataFrame([(2,)], "id int")
    assert union_evolving(a, b).count() == 2
    with pytest.raises(ValueError):
        union_strict(a, b)
