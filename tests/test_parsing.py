from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.functions.parsing import lenient_int, unparsable_reason
from ledgerflow.functions.text import normalized_label, normalized_name

# Head-count texts and their lenient integer reading (non-ANSI cast semantics).
CASES = [
    ("12", 12), ("  12  ", 12), ("+3", 3), ("010", 10), ("1.234", 1), ("-7.9", -7), ("5.", 5),
    (".5", 0), (".", 0), ("1.234.567", None), ("1,5", None), ("1e3", None), ("abc", None),
    ("3000000000", None), ("", None), (None, None), ("..", None), ("-", None),
    ("2147483647", 2147483647), ("-2147483648", -2147483648), ("2147483648", None),
]


def test_lenient_int_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = dict(df.select("t", lenient_int("t").alias("v")).collect())
    assert got == {t: v for t, v in CASES}


def test_lenient_int_ignores_ansi_setting(spark):
    session = spark.newSession()
    for ansi in ("true", "false"):
        session.conf.set("spark.sql.ansi.enabled", ansi)
        df = session.createDataFrame([(t,) for t, _ in CASES], "t string")
        assert dict(df.select("t", lenient_int("t")).collect()) == {t: v for t, v in CASES}


def test_unparsable_reason(spark):
    rows = [(None, "null"), ("", "blank"), ("   ", "blank"), ("99999999999", "range"), ("-3000000000", "range"),
            ("1,5", "malformed"), ("..", "malformed"), ("12", None), ("1.5", None)]
    df = spark.createDataFrame([(t,) for t, _ in rows], "t string")
    assert dict(df.select("t", unparsable_reason("t")).collect()) == dict(rows)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-(2**40), max_value=2**40), min_size=1, max_size=20),
       st.sampled_from(["", " ", "  "]))
def test_lenient_int_round_trips_integers(spark, values, pad):
    df = spark.createDataFrame([(f"{pad}{v}{pad}", v) for v in values], "t string, v long")
    for t, v, got in df.select("t", "v", lenient_int("t")).collect():
        assert got == (v if -(2**31) <= v < 2**31 else None)


def test_normalized_keys(spark):
    import unicodedata

    composed = "Peñíscola"
    df = spark.createDataFrame([(unicodedata.normalize("NFD", composed) + "  ", " Hombres "), (None, None)], "m string, s string")
    got = df.select(normalized_name("m"), normalized_label("s")).collect()
    assert tuple(got[0]) == (composed, "hombres")
    assert tuple(got[1]) == (None, None)


def test_white_space_and_length_of_plain_counts(spark):
    texts = {"12": 12, "12\n": 12, "12\u0085": 12, "\x0112": None, "0000000012": 12, "999999999": 999999999, "2147483647": 2147483647, "2147483648": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", lenient_int("t").alias("n")).collect()
    assert {r.t: r.n for r in rows} == texts
