"""Groups of linked names: their keys and sizes, and what the rounds that find them carry."""

from __future__ import annotations

from pyspark.sql.classic.dataframe import DataFrame

from starloom.operators.quality import linked_groups

# Made up for the test: b and d share x, d and a share y, c shares only an empty and a missing trade name with others.
ROWS = [("b", "x"), ("d", "x"), ("d", "y"), ("a", "y"), ("a", "y"), ("c", ""), ("b", ""), ("c", None), ("e", None), ("f", "z"), (None, "x"), (None, "z")]
EXPECTED = [("a", "a", 3), ("b", "a", 3), ("c", "c", 1), ("d", "a", 3), ("e", "e", 1), ("f", "f", 1)]


def test_rounds_carry_numbers_only(spark, monkeypatch):
    kept, checkpoint = [], DataFrame.checkpoint

    def recorded(df, *args, **kwargs):
        kept.append({kind for _, kind in df.dtypes})
        return checkpoint(df, *args, **kwargs)

    monkeypatch.setattr(DataFrame, "checkpoint", recorded)
    found = linked_groups(spark.createDataFrame(ROWS, "name string, trade string"), "name", "trade")
    assert sorted(map(tuple, found.collect())) == EXPECTED
    # The values themselves are stored when they are read and when they are numbered, not in the rounds.
    assert len(kept) > 4 and all(kinds == {"bigint"} for kinds in kept[2:])
