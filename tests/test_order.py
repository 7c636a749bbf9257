"""Reports that promise an order keep it, ties included."""

import pytest

from tessitura.plans import genres


@pytest.mark.parametrize("report", [genres.genre_counts])
def test_most_frequent_first_then_by_name(spark, small, report):
    rows = [tuple(r) for r in report(spark, small).collect()]
    assert len(rows) > 3
    assert rows == sorted(rows, key=lambda r: (-r[1], r[0] is not None, (r[0] or "").encode()))


@pytest.mark.parametrize("report", [genres.top_genres])
def test_ranks_count_up(spark, small, report):
    assert [r.rank for r in report(spark, small).collect()] == list(range(1, 11))
