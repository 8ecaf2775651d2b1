"""Approximate queries against exact brute force; forecasts against a
pandas recomputation and their held-out errors."""

import math

import pandas as pd
from pyspark.sql import functions as F

from sample_tables import tables
from meterflow.operators import forecast
from meterflow.plans import queries

BASE = tables("odd")


def test_active_sites_within_two_percent(spark):
    r = queries.decode_messages(spark, BASE).withColumn("day", F.date_trunc("day", "ts"))
    exact = {(x["topic"], x["day"]): x["n"] for x in
             r.groupBy("topic", "day").agg(F.count_distinct("site").alias("n")).collect()}
    got = {(x["topic"], x["day"]): x["sites"] for x in queries.approx_active_sites(spark, BASE).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.02 * exact[k] for k in exact)


def test_heavy_sites_cover_the_threshold(spark):
    m = spark.read.parquet(f"{BASE}/sensor_messages.parquet").select("key", "topic", "partition", "offset").distinct()
    counts = m.groupBy(F.coalesce(F.col("key").cast("string"), F.lit("default")).alias("site")).count().toPandas()
    total = counts["count"].sum()
    got = {x["site"]: x["n"] for x in queries.approx_heavy_sites(spark, BASE).collect()}
    for site, n in zip(counts["site"], counts["count"]):
        if n >= 0.01 * total:
            assert site in got and abs(got[site] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert site not in got


def test_quantile_ranks(spark):
    q = queries.approx_temperature_quantiles(spark, BASE).toPandas()
    t = queries.lateness_tagging(spark, BASE).where(
        (F.col("topic") == "thermo") & F.col("name").isin("TH1", "TH2") & (F.col("lateness") == "on_time")
    ).withColumn("day", F.date_trunc("day", "ts")).toPandas()
    groups = {k: sorted(g["value"]) for k, g in t.groupby(["site", "name", "day"])}
    assert len(q) == len(groups)
    for row in q.itertuples():
        values = groups[(row.site, row.name, pd.Timestamp(row.day))]
        n = len(values)
        assert row.n == n
        for p, v in ((0.5, row.p50), (0.95, row.p95)):
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n, (p, v, n)


def test_forecast_is_the_trailing_mean_with_weekday_correction(spark):
    # Made-up daily use: a weekly pattern on one site, a flat series on another.
    days = pd.date_range("2025-01-01", periods=21, freq="D")
    rows = [("a", "energy", d.to_pydatetime(), float(10 + (i % 7))) for i, d in enumerate(days)]
    rows += [("b", "water", d.to_pydatetime(), 5.0) for d in days[:5]]
    use = spark.createDataFrame(rows, "site string, series string, day timestamp, value double")
    got = forecast.consumption_forecast(use).toPandas().set_index(["site", "series", "day"])
    df = pd.DataFrame(rows, columns=["site", "series", "day", "value"])
    for (site, series), g in df.groupby(["site", "series"]):
        vals = list(g["value"]) + [None]
        dates = list(g["day"]) + [g["day"].iloc[-1] + pd.Timedelta(days=1)]
        for i in range(1, len(vals)):
            past = vals[max(0, i - 7):i]
            mean = sum(past) / len(past)
            f = mean
            if i >= 7:
                older = vals[max(0, i - 14):i - 7]
                if older and sum(older) / len(older) > 0:
                    f = mean * vals[i - 7] / (sum(older) / len(older))
            assert math.isclose(got.loc[(site, series, dates[i]), "forecast"], f, rel_tol=1e-9)
    # the weekly pattern is learnt: after two weeks the one-step error vanishes
    late = got.loc["a"].sort_index().iloc[14:]
    assert late["error"].dropna().abs().max() < 1e-9


def test_anomalies_flag_the_outlying_day(spark):
    rows = [("s", "Ebalance", pd.Timestamp("2025-01-01") + pd.Timedelta(days=i), 100.0 + (i % 3)) for i in range(20)]
    rows.append(("s", "Ebalance", pd.Timestamp("2025-02-01"), 400.0))
    b = spark.createDataFrame([(s, n, d.to_pydatetime(), v) for s, n, d, v in rows],
                              "site string, name string, day timestamp, value double")
    flagged = [r["value"] for r in forecast.meter_anomalies(b).where("is_anomaly").collect()]
    assert flagged == [400.0]


def test_site_report_agrees_with_daily_series(spark):
    rep = {(r["site"], r["day"]): r for r in queries.site_daily_report(spark, BASE).collect()}
    sums = {}
    for r in queries.daily_sum(spark, BASE).collect():
        sums[(r["site"], r["day"])] = sums.get((r["site"], r["day"]), 0) + r["value"]
    for k, v in sums.items():
        assert math.isclose(rep[k]["energy"], v, rel_tol=1e-9)
    for r in queries.daily_water(spark, BASE).collect():
        assert rep[(r["site"], r["day"])]["water"] == r["value"]
