import math

from pyspark.sql import functions as F

from ledgerflow.plans.reports import total_anomalies

COLS = "yr int, provincia string, municipio string, sexo string, total string, fichero string"


def _lines(series):
    rows = []
    for muni, values in series.items():
        for i, (total, men) in enumerate(values):
            yr = 2000 + i
            f = f"poblacion{yr}.csv"
            rows += [(yr, "P", muni, "Ambos sexos", str(total), f), (yr, "P", muni, "Hombres", str(men), f),
                     (yr, "P", muni, "Mujeres", str(total - men), f)]
    return rows


def test_planted_jump_and_split_rank_first(spark):
    # Made-up smooth histories with one planted jump and one planted sex split.
    smooth = [(1000 + 10 * i, 500 + 5 * i) for i in range(12)]
    jump = list(smooth)
    jump[7] = (3000, 1500)
    split = list(smooth)
    split[4] = (smooth[4][0], 900)
    df = spark.createDataFrame(_lines({"A": smooth, "B": jump, "C": split}), COLS)
    scored = total_anomalies(df).collect()
    top = sorted(scored, key=lambda r: -r.score)[:3]
    flagged = {(r.municipio, r.yr) for r in scored if r.is_anomaly}
    assert ("B", 2007) in flagged and ("C", 2004) in flagged
    assert not any(m == "A" for m, _ in flagged)
    assert {(r.municipio, r.yr) for r in top} >= {("B", 2007), ("C", 2004)}
    assert all(not math.isnan(r.score) for r in scored)


def test_one_row_per_municipality_year_with_nulls(spark):
    rows = _lines({"A": [(100, 50), (110, 55), (120, 60)]}) + [(2001, "P", "A", "Hombres", None, "poblacion2001.csv"),
                                                               (2002, None, "Z", "Ambos sexos", "5", "poblacion2002.csv")]
    out = total_anomalies(spark.createDataFrame(rows, COLS))
    assert out.count() == 3
    assert out.filter(F.col("score").isNull()).count() == 0
