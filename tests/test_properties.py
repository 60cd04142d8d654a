"""Properties that hold for any input, checked on generated invoice lines."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakecurate import schemas
from lakecurate.operators.relational import enrich_left
from lakecurate.plans.retail import clean_retail, retail_quarantine

text = st.one_of(st.none(), st.sampled_from(["", " a", "A", "b ", "x,y", 'q"t']))
line = st.tuples(
    st.sampled_from(["1", "2", "C3"]),
    st.sampled_from(["P1", "P2", "POST"]),
    text,
    st.one_of(st.none(), st.integers(-3, 3)),
    st.one_of(st.none(), st.sampled_from(["2024-01-01 10:00:00", "not recorded", "01/02/2024 10:00"])),
    st.one_of(st.none(), st.sampled_from([-1.0, 0.0, 1.005, 2.5])),
    st.one_of(st.none(), st.sampled_from([40001.0, 7.0, 1.5])),
    text,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@SETTINGS
@given(st.lists(line, min_size=0, max_size=25))
def test_cleaning_ignores_partitioning_and_repeats(spark, lines):
    raw = spark.createDataFrame(lines, schemas.RETAIL_LINE)
    once = rows(clean_retail(raw))
    assert rows(clean_retail(raw.repartition(7))) == once
    assert rows(clean_retail(raw.unionByName(raw))) == once
    distinct = raw.distinct().count()
    assert len(once) + retail_quarantine(raw).count() == distinct


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 9)), max_size=20),
       st.lists(st.tuples(st.sampled_from(["a", "c", None]), st.integers(0, 9)), max_size=10))
def test_left_join_keeps_every_left_row(spark, left, right):
    lf = spark.createDataFrame(left, "k string, x int")
    rf = spark.createDataFrame(right, "k string, y int")
    joined = enrich_left(lf, rf, ["k"])
    assert joined.columns[0] == "k"
    matches = {k: sum(1 for rk, _ in right if rk == k) for k, _ in left}
    expected = sum(max(1, matches[k]) if k is not None else 1 for k, _ in left)
    assert joined.count() == expected
