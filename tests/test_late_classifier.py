"""The late-arrival classifier ranks held-out reports at least as well as each line's late share."""

from __future__ import annotations

import datetime as dt

import pytest

from kerbside.plans import learning, model


def _area(late, score) -> float:
    """Area under the ROC curve, from ranks."""
    ranks = score.rank()
    ones = int(late.sum())
    return (ranks[late].sum() - ones * (ones + 1) / 2) / (ones * (len(late) - ones))


@pytest.mark.parametrize("folder", ["sf0001", "sf001"])
def test_classifier_is_no_worse_than_the_line_share(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scored = learning.late_arrival_classifier(spark, data_dir).toPandas()
    fact = model.fact_rows(spark, data_dir).select("BusLineId", "RecordDateTime", "DelaySeconds").toPandas()
    early = fact[fact["RecordDateTime"] < dt.datetime(2028, 5, 1)]
    late = early["DelaySeconds"] > 300
    share = scored["BusLineId"].map(late.groupby(early["BusLineId"]).mean()).fillna(late.mean())
    model_area, share_area = _area(scored["Late"], scored["Score"]), _area(scored["Late"], share)
    print(folder, round(model_area, 3), round(share_area, 3))
    assert model_area >= share_area
