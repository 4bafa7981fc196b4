"""Signal records under several indicator settings."""

import numpy as np
import pandas as pd

from screenwise import config, jobs
from screenwise.operators import settings


def test_reference_setting_equals_the_stored_records(spark, sf001):
    rows = jobs.compare_indicator_settings(spark, sf001).toPandas()
    stored = jobs.project_signal_record(spark, sf001).drop("trade_date").toPandas()
    same = rows[rows.setting == "reference"].drop(columns=["setting", "side"])
    pd.testing.assert_frame_equal(*(x.sort_values("ticker", ignore_index=True)[stored.columns] for x in (same, stored)))
    assert rows.groupby("ticker")[["price", "nvi_black"]].nunique(dropna=False).max().max() == 1
    assert set(rows.groupby("ticker").size()) == {3} and rows.groupby("setting").nvi_red.sum().nunique() == 3


def test_first_seed_starts_every_average_at_its_first_value():
    close = 100 + np.cumsum(np.random.default_rng(1).normal(size=40))

    def plain(values, length):
        out = [values[0]]
        for value in values[1:]:
            out.append(out[-1] + 2 / (length + 1) * (value - out[-1]))
        return np.array(out)

    bars = pd.DataFrame({"ticker": "A", "timeframe": config.INTRADAY, "bar_ts": range(40), "close": close, "nvi": 100.0})
    row = settings.last_values(bars, [settings.Setting("made up", macd=(3, 5, 2), seed="first")]).iloc[0]
    line = plain(close, 3) - plain(close, 5)
    assert np.isclose(row.macd_black, line[-1]) and np.isclose(row.macd_red, plain(line, 2)[-1])
