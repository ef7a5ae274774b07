"""The history of a table over successive exports."""

import datetime as dt

import pytest

from freightlens.plans.history import TableHistory

DAYS = [dt.date(2025, m, 1) for m in (1, 2, 3, 4)]
SCHEMA = "id string, name string, size int"
EXPORTS = [
    [("a", "x", 1), ("b", None, 2), ("c", "z", None)],
    [("a", "x", 1), ("b", "y", 2), ("d", "new", 4), (None, "no key", 0)],
    [("a", "x ", 1), ("b", "y", 2), ("c", "z", None), (None, "no key", 0)],
    [],
]


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


@pytest.fixture
def history(spark, tmp_path):
    return TableHistory(spark, str(tmp_path / "history"), "id")


def test_versions_and_earlier_states(spark, history):
    for day, export in zip(DAYS, EXPORTS):
        assert history.apply(spark.createDataFrame(export, SCHEMA), day)
        before = rows(history.read())
        assert not history.apply(spark.createDataFrame(export, SCHEMA), day)
        assert rows(history.read()) == before
    jan, feb, mar, apr = DAYS
    assert rows(history.read()) == sorted([
        ("a", "x", 1, jan, mar), ("a", "x ", 1, mar, apr), ("b", None, 2, jan, feb), ("b", "y", 2, feb, apr),
        ("c", "z", None, jan, feb), ("c", "z", None, mar, apr), ("d", "new", 4, feb, mar), (None, "no key", 0, feb, apr)], key=str)
    for day, export in zip(DAYS, EXPORTS):
        assert rows(history.as_of(day)) == sorted(export, key=str)
    with pytest.raises(ValueError):
        history.apply(spark.createDataFrame(EXPORTS[0], SCHEMA), dt.date(2025, 2, 15))


def test_a_run_that_stopped_before_its_log_entry_is_repeated(spark, history):
    history.apply(spark.createDataFrame(EXPORTS[0], SCHEMA), DAYS[0])
    before = rows(history.read())
    # What a stopped run leaves behind: written versions, but no entry in the log.
    spark.createDataFrame([("a", "half", 1, DAYS[1], None)], SCHEMA + ", valid_from date, valid_to date").write.parquet(
        f"{history.path}/versions/export_day={DAYS[1]}/state=open")
    assert rows(history.read()) == before
    history.apply(spark.createDataFrame(EXPORTS[1], SCHEMA), DAYS[1])
    assert rows(history.as_of(DAYS[1])) == sorted(EXPORTS[1], key=str)
