"""Price forecasts with ranges that past forecasts have calibrated."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON = 20
LEAST_PRICES = 252
SCALE_ROWS = 60     # daily price changes that tell how much a price moves at present
MEAN_ROWS = 250     # prices whose mean a price may return to
PAST_MOVES = 750    # past moves over the horizon that calibrate pull and range
SURE_ERRORS = 3.0   # standard errors above zero from which a pull to the mean is believed


def _whole_series(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows, cut only between commodities; those of one follow each other."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        codes = rows["commodity_code"].to_numpy()
        others = np.flatnonzero(codes != codes[-1]) if len(codes) else codes
        cut = others[-1] + 1 if len(others) else 0
        if cut:
            yield rows.iloc[:cut]
        held = rows.iloc[cut:]
    if held is not None and len(held):
        yield held


def _mean(values: np.ndarray, known: np.ndarray, rows: int) -> np.ndarray:
    """Mean of the last ``rows`` values; each has ``known`` ones up to it."""
    total = np.zeros(len(values))
    for back in range(min(rows, len(values)) - 1, -1, -1):
        total[back:] += np.where(known[back:] > back, values[:len(values) - back], 0.0)
    return total / np.minimum(known, rows)


def _deviation(values: np.ndarray, known: np.ndarray, rows: int) -> np.ndarray:
    """Population deviation of the last ``rows`` values, exactly 0 for equal ones."""
    n, mean, squares = (np.zeros(len(values)) for _ in range(3))
    for back in range(min(rows, len(values)) - 1, -1, -1):
        at = back + np.flatnonzero(known[back:] > back)
        n[at] += 1
        off = values[at - back] - mean[at]
        step = off / n[at]
        mean[at] += step
        squares[at] += off * (off - step)
    return np.sqrt(squares / np.maximum(n, 1))


def _before(values: np.ndarray, rows: int) -> np.ndarray:
    """The values ``rows`` rows earlier."""
    return np.concatenate([np.full(min(rows, len(values)), np.nan), values[:max(len(values) - rows, 0)]])


def _pull(move: np.ndarray, gap: np.ndarray, horizon: int) -> float:
    """The part of the distance from the mean that past moves closed, or 0 if that may be chance."""
    both, own, moved = (np.cumsum(x)[-1] if len(x) else 0.0 for x in (move * gap, gap * gap, move * move))
    if own == 0:
        return 0.0
    pull = both / own
    # Moves that start on neighbouring days overlap, so they tell less than their number suggests.
    error = np.sqrt((moved - pull * both) * horizon / (own * len(move)))
    return min(pull, 1.0) if pull > SURE_ERRORS * error else 0.0


def _share(sorted_values: np.ndarray, share: float) -> float:
    """The value below which ``share`` of sorted values lies."""
    at = int(np.floor(len(sorted_values) * share + 1.0))
    return sorted_values[at - 1] if at <= len(sorted_values) else np.nan


def _month_ends(rows: pd.DataFrame, horizon: int, tail: float) -> pd.DataFrame:
    """What a forecast needs at each wanted month's newest price, for whole series in date order.

    A move is the change over ``horizon`` prices in units of the scale at its start, and its gap the distance from
    the mean then, in the same unit.  Changes, not ratios, are used, so prices may be zero or negative.
    """
    codes, month, price = (rows[c].to_numpy() for c in ("commodity_code", "month", "price_value"))
    new = np.append(True, codes[1:] != codes[:-1])
    start = np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))
    place = np.arange(len(rows)) - start + 1
    gap_now = _mean(price, place, MEAN_ROWS) - price
    scale = _deviation(price - _before(price, 1), place - 1, SCALE_ROWS)
    with np.errstate(divide="ignore", invalid="ignore"):
        move = (price - _before(price, horizon)) / _before(scale, horizon)
        gap = _before(gap_now, horizon) / _before(scale, horizon)
    usable = (place > horizon + SCALE_ROWS) & (_before(scale, horizon) > 0)

    last = np.append(new[1:] | (month[1:] > month[:-1]), True)
    ends = np.flatnonzero(last & rows["wanted"].to_numpy(bool) & (place >= LEAST_PRICES))
    found = []
    for end in ends:
        past = slice(max(start[end], end + 1 - PAST_MOVES), end + 1)
        moves, gaps = move[past][usable[past]], gap[past][usable[past]]
        pull = _pull(moves, gaps, horizon)
        beyond = np.sort(moves - pull * gaps)
        later = end + horizon
        actual = price[later] if later < len(rows) and start[later] == start[end] else np.nan
        found.append((pull, _share(beyond, tail), _share(beyond, 1 - tail), actual))
    out = pd.DataFrame(found, columns=["pull", "low", "high", "actual_price"], dtype="float64")
    return out.assign(commodity_code=codes[ends], day=rows["day"].to_numpy()[ends], price_value=price[ends],
                      scale=scale[ends], gap_now=gap_now[ends])


def price_forecasts(daily: DataFrame, first_month: dt.date, horizon: int = HORIZON,
                    coverage: float = 0.8) -> DataFrame:
    """A forecast from every month's newest price, for the price ``horizon`` prices later.

    A price is expected to stay, unless the commodity's past moves clearly went back to the mean of the year
    before: then it closes the part of that distance which they closed, by least squares.  What past moves did
    beyond that, in units of the scale of their time, gives the range that holds a ``coverage`` share of prices.  Only moves completed by the
    forecast's date count.  A commodity needs ``LEAST_PRICES`` prices by then.
    """
    tail = (1 - coverage) / 2
    month = F.trunc("price_date", "month")
    series = (daily.select("commodity_code", F.unix_date("price_date").alias("day"), "price_value",
                           F.unix_date(month).alias("month"), (month >= F.lit(first_month)).alias("wanted"))
              .repartition("commodity_code").sortWithinPartitions("commodity_code", "day"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_series(batches):
            yield _month_ends(rows, horizon, tail)

    ends = series.mapInPandas(run, "commodity_code string, day int, price_value double, scale double, "
                                   "gap_now double, pull double, low double, high double, actual_price double")
    expected = F.col("price_value") + F.col("pull") * F.col("gap_now")
    return ends.select(
        "commodity_code", F.date_from_unix_date("day").alias("forecast_date"), F.col("price_value").alias("last_price"),
        expected.alias("forecast_price"),
        *[F.coalesce(edge(expected, expected + F.col("scale") * F.col(beyond)), expected).alias(name)
          for name, edge, beyond in (("low_price", F.least, "low"), ("high_price", F.greatest, "high"))],
        "actual_price")
