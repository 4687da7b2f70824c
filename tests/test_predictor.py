"""Held-out acceptance of the result predictor: at least as accurate as picking the
higher-rated side (less 0.01), and a lower log loss than the training label frequencies."""

import math

from pyspark.sql import functions as F

from plyframe import jobs
from plyframe.plans.raw_reports import landed_lines


def test_result_predictor_beats_baselines(spark, sf01):
    pred = jobs.result_predictor(spark, sf01)
    raw = spark.read.parquet(f"{sf01}/game_records.parquet")
    lines = landed_lines(raw).where(F.col("Result").isin("1-0", "0-1", "1/2-1/2"))
    test = pred.join(lines, ["source_file", "source_line"]).collect()
    train = lines.where(F.col("ingested_at") < F.lit("2021-03-25 00:00:00").cast("timestamp"))
    freq = {r.Result: r["count"] for r in train.groupBy("Result").count().collect()}
    n_train = sum(freq.values())
    assert test and all(abs(r.p_white_win + r.p_black_win + r.p_draw - 1) < 1e-6 for r in test)

    def baseline(r):
        if r.WhiteElo is None or r.BlackElo is None or r.WhiteElo >= r.BlackElo:
            return "1-0"
        return "0-1"

    acc = sum(r.predicted == r.Result for r in test) / len(test)
    base = sum(baseline(r) == r.Result for r in test) / len(test)
    assert acc >= base - 0.01

    def p_of(r):
        return {"1-0": r.p_white_win, "0-1": r.p_black_win, "1/2-1/2": r.p_draw}[r.Result]

    loss = -sum(math.log(max(p_of(r), 1e-15)) for r in test) / len(test)
    prior = -sum(math.log(freq[r.Result] / n_train) for r in test) / len(test)
    assert loss < prior
