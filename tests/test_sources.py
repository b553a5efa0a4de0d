"""Reading tables from either format, noticing changes, and splitting large groups."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tidewatch.operators import profiling, quantiles, sampling
from tidewatch.plans import common, profiles
from tidewatch.sources import csv_files, tables
from tidewatch.sources.geojson import read_zones_geojson
from tidewatch.sources.zone_exports import merge_zone_exports


def test_csv_is_read_where_there_is_no_parquet(spark, small_dir, tmp_path):
    requests = tables.read_requests(spark, small_dir)
    requests.write.csv(f"file://{tmp_path}/requests.csv", header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    found = tables.read_requests(spark, f"file://{tmp_path}")
    assert found.schema == requests.schema and found.count() == requests.count()
    columns = ["request_id", "mmsi_list", "hours_back"]
    assert found.select(columns).exceptAll(requests.select(columns)).isEmpty()
    with pytest.raises(AnalysisException):
        tables.read_positions(spark, str(tmp_path))


def test_tracks_follow_a_changed_table(spark, small_dir, tmp_path):
    positions = tables.read_positions(spark, small_dir)
    positions.where("msg_id % 2 = 0").write.parquet(f"{tmp_path}/positions.parquet")
    before = common.tracks(spark, str(tmp_path)).count()
    positions.where("msg_id % 2 = 1").write.mode("append").parquet(f"{tmp_path}/positions.parquet")
    assert common.tracks(spark, str(tmp_path)).count() > before


def test_small_groups_of_a_large_key_are_not_large(spark, monkeypatch):
    rows = spark.range(300).select(F.lit("v").alias("vessel"), F.when(F.col("id") < 200, F.col("id") % 50).otherwise(99).alias("trip"), F.col("id").cast("double").alias("x"))
    split = []
    whole = quantiles._heavy_quantiles
    monkeypatch.setattr(quantiles, "_heavy_quantiles", lambda df, *a: split.append(df.select("trip").distinct().count()) or whole(df, *a))
    run = lambda limit: sorted(quantiles.aggregate_with_quantiles(rows, ["vessel", "trip"], [], [("x", 0.3, "q")], limit, rows, ["vessel"]).collect())
    assert run(1000) == run(150)
    assert split == []
    assert run(50) == run(1000)
    assert split == [1]


def test_cut_off_of_the_smallest_hashes(spark):
    hashes = [5, 5, 5, 7, 2**31, 2**32 - 1, 2**20, 2**20 + 1]
    df = spark.createDataFrame([(h, f"k{i}") for i, h in enumerate(hashes)], "_h long, key string")
    ordered = sorted((h, f"k{i}") for i, h in enumerate(hashes))
    assert [sampling.smallest_k_threshold(df, k, "key") for k in range(1, 9)] == ordered
    assert sampling.smallest_k_threshold(df, 0, "key") is None
    assert sampling.smallest_k_threshold(df, 9, "key") is None


def test_csv_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "one+1.csv").write_text('request_id,mmsi_list,hours_back,requested_at\n1," 07,""x""\n é ",5,2024-03-01 00:00:00.123456\n')
    (tmp_path / "two 2.csv").write_text('extra,hours_back,"requested_at",mmsi_list,request_id\r\nz,,2024-03-02 00:00:00,"",2\r\n')
    (tmp_path / "empty.csv").write_text("")
    found = csv_files.read_csv_table(spark, str(tmp_path), tables.REQUESTS_SCHEMA)
    assert found.schema == tables.REQUESTS_SCHEMA
    assert sorted(map(tuple, found.collect())) == [(1, ' 07,"x"\n é ', 5, dt.datetime(2024, 3, 1, 0, 0, 0, 123456)), (2, None, None, dt.datetime(2024, 3, 2))]
    (tmp_path / "three.csv").write_text("request_id,hours_back,requested_at\n3,1,\n")
    with pytest.raises(ValueError, match="1 of 3 CSV files"):
        csv_files.read_csv_table(spark, str(tmp_path), tables.REQUESTS_SCHEMA)


def test_large_csv_files_are_read_by_many_tasks(spark, tmp_path):
    lines = "".join(f'{i},"a, ""{i}""",5,2024-03-01 00:00:00\n' for i in range(20_000))
    (tmp_path / "one.csv").write_text("request_id,mmsi_list,hours_back,requested_at\n" + lines)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        found = csv_files.read_csv_table(spark, str(tmp_path), tables.REQUESTS_SCHEMA)
        assert found.rdd.getNumPartitions() > 5
        assert found.count() == 20_000 and found.where("mmsi_list <> concat('a, \"', request_id, '\"')").isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_only_new_files_are_profiled(spark, small_dir, tmp_path, monkeypatch):
    positions = tables.read_positions(spark, small_dir)
    table, store = f"{tmp_path}/positions.parquet", f"{tmp_path}/store"
    read = []
    whole = profiling.file_profiles
    monkeypatch.setattr(profiling, "file_profiles", lambda df: read.append(len(df.inputFiles())) or whole(df))
    for part, files in ((0, 2), (1, 3), (None, 0)):
        if files:
            positions.where(F.col("msg_id") % 2 == part).repartition(files).write.mode("append").parquet(table)
        found = {r.column_name: r for r in profiles.incremental_column_profile(spark, str(tmp_path), store).collect()}
    assert read == [2, 3]
    speeds = sorted(r.speed for r in positions.where("speed is not null and not isnan(speed)").select("speed").collect())
    for exact in profiling.column_profile(positions).collect():
        near = found.pop(exact.column_name)
        for measure in ("nulls", "count", "mean", "std", "min", "max"):
            assert near[measure] == (None if exact[measure] is None else pytest.approx(exact[measure])), (exact, near)
        if exact.column_name == "speed":
            for q, value in ((0.25, near.q25), (0.5, near.median), (0.75, near.q75)):
                assert sum(x < value for x in speeds) - 3 <= q * len(speeds) <= sum(x <= value for x in speeds) + 3
    assert not found


def test_zone_exports_with_different_columns(spark, tmp_path):
    spark.sql("select 1L WDPAID, 2 MARINE, 'n' NAME").write.parquet(f"{tmp_path}/a")
    with pytest.raises(ValueError, match="PA_DEF"):
        merge_zone_exports(spark, str(tmp_path))
    spark.sql("select '1' PA_DEF, explode(array(0, 1)) MARINE, 3L WDPAID, 'x' other").write.parquet(f"{tmp_path}/b")
    merged = merge_zone_exports(spark, str(tmp_path))
    assert merged.columns == tables.ZONES_SCHEMA.fieldNames()
    assert sorted((r.WDPAID, r.MARINE, r.PA_DEF, r.NAME, r.geometry) for r in merged.collect()) == [(1, 2, None, "n", None), (3, 1, "1", None, None)]


def test_zones_from_geojson(spark, tmp_path):
    # The zones are made up for the test.
    ring, hole = "[[0,0],[4.1,0],[0,0.30000000000000004],[0,0]]", "[[1,0.01,7],[2,0.01,7],[1,0.02,7],[1,0.01,7]]"
    one = '{"type": "Feature", "geometry": {"type": "Polygon", "coordinates": [%s,%s]}, "properties": {"MARINE": 2, "NAME": " É\\n,", "WDPAID": 9007199254740993, "PA_DEF": "1"}}' % (ring, hole)
    two = '{"properties":{"PA_DEF":1,"MARINE":"1","GIS_AREA":1e-7,"WDPAID":"2","other":{"type":"x"}},"geometry":{"coordinates":[[%s],[%s]],"type":"MultiPolygon"},"type":"Feature"}' % (ring, ring)
    land = '{"type":"Feature","geometry":null,"properties":{"WDPAID":3,"MARINE":0,"PA_DEF":"1"}}'
    (tmp_path / "a.geojson").write_text(f'{{"type":"FeatureCollection","features":[\n{one},\n{land}\n]}}\n')
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "b.geojson").write_text(f'{{"type":"FeatureCollection","features":[{two},{land},{two}]}}\n')
    found = read_zones_geojson(spark, str(tmp_path))
    assert found.columns == tables.ZONES_SCHEMA.fieldNames()
    rows = sorted(found.collect())
    assert [(r.WDPAID, r.MARINE, r.PA_DEF, r.NAME, r.GIS_AREA) for r in rows] == [(2, 1, "1", None, 1e-7)] * 2 + [(2**53 + 1, 2, "1", " É\n,", None)]
    outer = [(0.0, 0.0), (4.1, 0.0), (0.0, 0.1 + 0.2), (0.0, 0.0)]
    assert rows[0].geometry == [[outer], [outer]]
    assert rows[2].geometry == [[outer, [(1.0, 0.01), (2.0, 0.01), (1.0, 0.02), (1.0, 0.01)]]]
    assert read_zones_geojson(spark, str(tmp_path), "a").count() == 1

    with pytest.raises(AnalysisException):
        read_zones_geojson(spark, str(tmp_path), "c")
    (tmp_path / "c.geojson").write_text(land.replace("PA_DEF", "PA") + "\n")
    with pytest.raises(ValueError, match="PA_DEF"):
        read_zones_geojson(spark, str(tmp_path), "c")
    (tmp_path / "d.geojson").write_text(one[:-30] + "\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_zones_geojson(spark, str(tmp_path), "d").collect()
