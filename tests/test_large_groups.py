"""Work on large groups grows in proportion to their rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewatch.operators import cleaning, quantiles, scan


def test_filling_reads_no_following_rows(spark, capsys):
    # The values are made up for the test.
    rows = spark.createDataFrame(
        [("a", 0, 1, None), ("a", 0, 2, None), ("a", 1, 3, 7.0), ("a", 1, 4, None), ("a", 2, 5, 9.0), ("a", 3, 6, None), ("b", 0, 1, None)],
        "mmsi string, chunk bigint, msg_id bigint, v double",
    )
    out = scan.fill_nearest(rows, "v", "filled", 0.0, order=["msg_id"])
    assert [r.filled for r in out.orderBy("mmsi", "msg_id").collect()] == [7.0, 7.0, 7.0, 7.0, 9.0, 9.0, 0.0]
    out.explain()
    assert "currentrow$(), unboundedfollowing$()" not in capsys.readouterr().out


def test_rows_are_read_few_times_for_large_groups(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(x: float) -> float:
        read.add(1)
        return x

    values = F.udf(seen, "double").asNondeterministic()
    rows = spark.range(1000).select((F.col("id") % 3).alias("g"), values((F.col("id") * 37 % 1000).cast("double")).alias("x"))
    run = lambda limit: sorted(quantiles.aggregate_with_quantiles(rows, ["g"], [F.count("x").alias("n")], [("x", 0.3, "q")], limit).collect())
    small = run(1000)
    before = read.value
    assert run(50) == small
    assert read.value - before <= 3 * 1000


def test_tracks_are_split_only_where_vessels_are_busy(spark):
    # The reports are made up for the test: one a day for two vessels, each sent twice.
    ids = spark.range(60).select(F.col("id").alias("msg_id"), F.concat(F.lit("10000000"), F.col("id") % 2).alias("mmsi"), F.timestamp_seconds(F.lit(1_709_251_200) + F.col("id") * 43_200).alias("received_at"))
    measures = [F.lit(1.0).alias(c) for c in cleaning.MEASURES]
    raw = ids.select("*", F.date_format("received_at", "yyyy-MM-dd HH:mm:ss").alias("timestamp"), *measures)
    tracks = cleaning.clean_tracks(raw.union(raw))
    assert sorted(tuple(r) for r in tracks.groupBy("mmsi").agg(F.count("*"), F.count_distinct(scan.CHUNK)).collect()) == [("100000000", 30, 1), ("100000001", 30, 1)]
    assert scan.adaptive_chunk_seconds(raw, target_rows=10) < 10 * 86_400
