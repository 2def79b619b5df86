from pyspark.sql import functions as F

from helpers import assert_same_rows, bag, forget
from ledgerflow.plans.audit import consecutive_diffs, snapshot_changes, snapshot_diff, total_violations

COLS = "provincia string, municipio string, sexo string, total string"
Y2024 = [
    ("P1", "Ok", "Ambos sexos", "30"), ("P1", "Ok", "Hombres", "10"), ("P1", "Ok", "Mujeres", "20"),
    ("P1", "Bad", "Ambos sexos", "31"), ("P1", "Bad", "Hombres", "10"), ("P1", "Bad", "Mujeres", "20"),
    ("P2", "Gap", "Ambos sexos", "9"), ("P2", "Gap", "Hombres", None),
    ("P2", "Dots", "Ambos sexos", "1.200"), ("P2", "Dots", "Hombres", "600"), ("P2", "Dots", "Mujeres", "600"),
    ("P2", "Gone", "Hombres", "5"), (None, "NoKey", "Hombres", "1"),
]
Y2025 = [
    ("P1", "Ok", "Ambos sexos", "30"), ("P1", "Ok", "Hombres", "010"), ("P1", "Ok", "Mujeres", "20"),
    ("P1", "Bad", "Ambos sexos", "30"), ("P1", "Bad", "Hombres", "10"), ("P1", "Bad", "Mujeres", "20"),
    ("P2", "Gap", "Ambos sexos", "9"), ("P2", "Gap", "Hombres", None),
    ("P2", "Dots", "Ambos sexos", "1.200"), ("P2", "Dots", "Hombres", "600"), ("P2", "Dots", "Mujeres", "600"),
    ("P2", "New", "Mujeres", "7"), (None, "NoKey", "Hombres", "1"),
]
KEYS = ["provincia", "municipio", "sexo"]


def _frames(spark):
    return spark.createDataFrame(Y2024, COLS), spark.createDataFrame(Y2025, COLS)


def test_snapshot_diff_edge_cases(spark):
    a, b = _frames(spark)
    expected = [
        ("P1", "Bad", "Ambos sexos", "31", "30"), ("P1", "Ok", "Hombres", "10", "010"),
        ("P2", "Gap", "Hombres", None, None), ("P2", "Gone", "Hombres", "5", None),
        ("P2", "New", "Mujeres", None, "7"), (None, "NoKey", "Hombres", "1", None), (None, "NoKey", "Hombres", None, "1"),
    ]
    assert_same_rows(snapshot_diff(a, b, KEYS, "total", "total_2024", "total_2025"), expected,
                     KEYS + ["total_2024", "total_2025"])


def test_snapshot_changes_kinds(spark):
    a, b = _frames(spark)
    kinds = bag(snapshot_changes(a, b).select("municipio", "change").collect())
    assert kinds[("Gone", "removed")] == 1 and kinds[("New", "added")] == 1 and kinds[("Gap", "changed")] == 1
    assert kinds[("NoKey", "removed")] == 1 and kinds[("NoKey", "added")] == 1


def test_diff_laws(spark):
    a, b = _frames(spark)
    ab = snapshot_diff(a, b, KEYS, "total", "x", "y").collect()
    ba = snapshot_diff(b, a, KEYS, "total", "y", "x").select(*KEYS, "x", "y").collect()
    assert bag(ab) == bag(ba)
    self_diff = snapshot_diff(a, a, KEYS, "total", "x", "y")
    assert self_diff.filter(F.col("x").isNotNull() & F.col("y").isNotNull()).count() == 0


def test_total_violations(spark):
    a, b = _frames(spark)
    cols = ["provincia", "municipio", "Ambos_sexos", "Hombres", "Mujeres"]
    assert_same_rows(total_violations(a), [("P1", "Bad", 31, 10, 20), ("P2", "Dots", 1, 600, 600)], cols)
    assert_same_rows(total_violations(b), [("P2", "Dots", 1, 600, 600)], cols)


def test_total_violations_sum_without_overflow(spark):
    rows = [("P", "M", "Ambos sexos", "2147483647"), ("P", "M", "Hombres", "2147483647"), ("P", "M", "Mujeres", "2")]
    out = total_violations(spark.createDataFrame(rows, COLS))
    assert out.count() == 1


def test_load_checked_holds_back_groups_in_violation(spark, tmp):
    from ledgerflow.plans.audit import load_checked
    from ledgerflow.sinks.tables import read_keyed_table, upsert_table

    cols = "provincia string, municipio string, sexo string, total string"
    forget(spark, "t_checked")
    stored = [("P", "bad", "Hombres", "1"), ("P", "good", "Hombres", "1")]
    upsert_table(spark, spark.createDataFrame(stored, cols), "t_checked", f"{tmp}/t", ["provincia", "municipio", "sexo"])
    lines = [
        ("P", "good", "Ambos sexos", "5"), ("P", "good", "Hombres", "2"), ("P", "good", "Mujeres", "3"),
        ("P", "bad", "Ambos sexos", "9"), ("P", "bad", "Hombres", "2"), ("P", "bad", "Mujeres", "3"), ("P", "bad", "otro", "x"),
        (None, "bad", "Ambos sexos", "9"), (None, "bad", "Hombres", "2"), (None, "bad", "Mujeres", "3"),
        ("P", "gap", "Ambos sexos", "9"), ("P", "gap", "Hombres", None),
    ]
    assert load_checked(spark, spark.createDataFrame(lines, cols), "t_checked", f"{tmp}/t", f"{tmp}/held") == 2
    assert_same_rows(read_keyed_table(spark, f"{tmp}/held"), lines[3:10])
    assert_same_rows(spark.table("t_checked"), [stored[0], *lines[:3], *lines[10:]])


def test_compare_line_counts_finds_lost_and_doubled_rows(spark):
    from ledgerflow.plans.audit import compare_line_counts

    def lines(*labels):
        return spark.createDataFrame([(x,) for x in labels], "sexo string")

    found = compare_line_counts(
        {"a": lines("h", "h", None), "b": lines("m")}, {"a": lines("h", None), "b": lines("m", "h")}, "sexo"
    )
    assert_same_rows(
        found, [("a", "h", 2, 1, False), ("a", None, 1, 1, True), ("b", "m", 1, 1, True), ("b", "h", 0, 1, False)]
    )


def test_a_corrected_year_is_published_empty(spark, tmp):
    from ledgerflow.plans.audit import store_by_year

    schema = "yr int, provincia string, n int"
    found = spark.createDataFrame([(2024, "P", 1), (2025, "Q", 2)], schema)
    for rows in (found, found.where("yr = 2025"), found.limit(0)):
        store_by_year(spark, rows, [2023, 2024, 2025], f"{tmp}/years", "t_faults_")
        for year in (2023, 2024, 2025):
            assert_same_rows(spark.table(f"t_faults_{year}"), [r[1:] for r in rows.where(f"yr = {year}").collect()], ["provincia", "n"])


def test_broken_lines_are_kept_for_review(spark, tmp):
    from ledgerflow.plans.audit import load_reviewed

    forget(spark, "t_reviewed")
    # Made-up lines, broken on purpose.
    lines = ["k;v", "1;a", '2;"b;c"', "3", " 4;x;y ", ";", "5;", '6;"d;e";f']
    with open(f"{tmp}/in.csv", "w", encoding="utf-8") as file:
        file.write("\n".join(lines))
    broken = load_reviewed(spark, f"{tmp}/in.csv", ";", "t_reviewed", f"{tmp}/t", f"{tmp}/r", keys=["k"])
    assert_same_rows(broken, [("3", 1), (" 4;x;y ", 3), ('6;"d;e";f', 3)], ["linea", "campos"])
    assert_same_rows(spark.table("t_reviewed"), [("1", "a"), ("2", "b;c"), (None, None), ("5", None)])


def test_consecutive_diffs_shuffle_the_lines_once(spark):
    # Made-up lines: 2003 is missing, "Twice" repeats with other totals, and 2,500 copies meet one line.
    years = {
        2001: [*Y2024, ("P1", "Twice", "Hombres", "1"), ("P1", "Twice", "Hombres", "2"), ("P1", "Many", "Hombres", "1")],
        2002: [*Y2025, ("P1", "Twice", "Hombres", "1"), ("P1", "Twice", "Hombres", "3"), *[("P1", "Many", "Hombres", "2")] * 2500],
        2004: Y2024,
        2005: Y2025,
    }
    of_year = {y: spark.createDataFrame(rows, COLS) for y, rows in years.items()}
    lines = spark.createDataFrame([(y, *row) for y, rows in years.items() for row in rows], f"yr int, {COLS}")
    expected = []
    for y in (2001, 2002, 2004):
        following = of_year.get(y + 1, of_year[2001].limit(0))
        expected += [(y, y + 1, *row) for row in snapshot_diff(of_year[y], following, KEYS).collect()]
    found = consecutive_diffs(lines, list(years))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert_same_rows(found, expected, ["year_from", "year_to", *KEYS, "total_from", "total_to"])
