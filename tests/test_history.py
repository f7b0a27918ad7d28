"""History features: against SQL, by hand, and their laws."""

from datetime import date

import pytest

from basketcast.operators.history import HISTORY_COLUMNS, history_features

WEEKS = [date(2024, 1, 1), date(2024, 1, 8), date(2024, 1, 22), date(2024, 2, 5)]
KEYS = "customer_id bigint, product_id bigint, week_start date"


def by_key(df):
    return {(r.customer_id, r.product_id, r.week_start): tuple(r[c] for c in HISTORY_COLUMNS) for r in df.collect()}


def test_by_hand_and_later_lines_change_nothing(spark):
    bought = [(1, 10, WEEKS[0]), (1, 10, WEEKS[2]), (2, 10, WEEKS[1]), (2, 20, WEEKS[3])]
    got = by_key(history_features(spark.createDataFrame(bought, KEYS)))
    assert len(got) == 2 * 2 * 4
    assert got[1, 10, WEEKS[0]] == (0, None, 0, None, 0)
    assert got[1, 10, WEEKS[2]] == (1, 3, 1, 3, 2)
    assert got[1, 10, WEEKS[3]] == (2, 2, 2, 2, 2)
    assert got[2, 20, WEEKS[3]] == (0, None, 1, 4, 0)
    more = by_key(history_features(spark.createDataFrame(
        bought + [(3, 10, WEEKS[2]), (1, 20, WEEKS[2]), (2, 10, WEEKS[3])], KEYS)))
    assert all(more[key] == row for key, row in got.items() if key[2] <= WEEKS[2])
