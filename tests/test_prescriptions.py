"""Strongest meridian and index bands, including the band edges."""
import pytest

from lensmeter.functions.prescriptions import index_band, max_meridian

EDGES = [(0.0, "1.5"), (1.0, "1.5"), (1.25, "1.53"), (2.5, "1.53"), (2.75, "1.6"), (4.5, "1.6"),
         (4.75, "1.67"), (8.0, "1.67"), (8.25, "1.74"), (float("nan"), "0"), (None, None)]


def test_band_edges(spark):
    df = spark.createDataFrame([(p,) for p, _ in EDGES], "p double")
    got = [r.b for r in df.select(index_band("p").alias("b")).collect()]
    assert got == [b for _, b in EDGES]


@pytest.mark.parametrize(
    "sph,cyl,expected",
    [(1.25, -5.0, 3.75), (7.25, -2.25, 7.25), (-3.0, -1.25, 4.25), (-5.75, -1.75, 7.5), (8.25, -3.75, 8.25),
     (5.0, -4.25, 5.0), (6.75, -7.0, 6.75), (5.25, 0.5, 5.75), (0.0, -0.0, 0.0), (1.0, None, None)],
)
def test_meridian(spark, sph, cyl, expected):
    df = spark.createDataFrame([(sph, cyl)], "sph double, cyl double")
    assert df.select(max_meridian("sph", "cyl").alias("m")).first().m == expected


def python_band(p):
    if p != p:
        return "0"
    for bound, label in ((1.0, "1.5"), (2.5, "1.53"), (4.5, "1.6"), (8.0, "1.67")):
        if p <= bound:
            return label
    return "1.74"


def test_meridian_and_band_match_python_on_quarter_steps(spark):
    steps = [q / 4 for q in range(-48, 49)]
    df = spark.createDataFrame([(s, c) for s in steps for c in steps[::3]], "sph double, cyl double")
    got = df.select("sph", "cyl", max_meridian("sph", "cyl").alias("m"), index_band(max_meridian("sph", "cyl")).alias("b"))
    for r in got.collect():
        m = max(abs(r.sph), abs(r.sph + r.cyl))
        assert r.m == m and r.b == python_band(m)
