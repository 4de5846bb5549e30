"""Payload flattening, model reply parsing, conversations and narrative retries."""

from __future__ import annotations

import datetime as dt
import sys

from pyspark import cloudpickle

from barrelwise.operators import narrative
from barrelwise.sources import payloads
from barrelwise.sources.schemas import (
    CONVERSATIONS, EIA_PAYLOADS, ENERGY_COMMODITIES, FRED_PAYLOADS, MODEL_RESPONSES)

T0 = dt.datetime(2026, 5, 1, 1, 0, tzinfo=dt.timezone.utc)


def eia(spark, rows):
    return spark.createDataFrame(rows, EIA_PAYLOADS)


def dimension(spark):
    return spark.createDataFrame([
        ("NRG_WTI", "WTI", "West Texas Intermediate", "Crude Oil", 1.0, "USD/barrel", "", T0),
        ("NRG_WTI", "WTI", "Older name", "Crude Oil", 1.0, "USD/barrel", "",
         T0 - dt.timedelta(days=1))], ENERGY_COMMODITIES)


def test_eia_rows_and_quarantine(spark):
    data = [("2026-04-30", "70.5"), ("2026-04-29", "."), ("2026-04-28", " 1,204.5 "),
            ("2026-04-27", None), ("2026-04-26", "1e2"), ("2026-04-26", "NaN"), ("x", "")]
    rows = [(1, "WTI", "s", "daily", T0, (None, data)),
            (2, "WTI", "s", "daily", T0, ("rate limited", None)),
            (3, "WTI", "s", "daily", T0, None),
            (4, "wti", "s", "daily", T0, (None, [("2026-04-30", "1")])),
            (5, "WTI", "s", "weekly", T0, (None, data))]
    accepted, rejected = payloads.eia_price_rows(eia(spark, rows), dimension(spark))
    got = sorted((r["payload_id"], r["position"], r["price_value"], r["commodity_name"])
                 for r in accepted.collect())
    assert got == [(1, 1, 70.5, "West Texas Intermediate"), (1, 5, 100.0, "West Texas Intermediate"),
                   (4, 1, 1.0, "")]
    assert sorted(r["position"] for r in rejected.collect()) == [2, 3, 4, 6, 7]


def test_no_payload_gives_no_rows(spark):
    accepted, rejected = payloads.eia_price_rows(eia(spark, []), dimension(spark))
    assert accepted.count() == 0 and rejected.count() == 0


def test_petroleum_rows_and_summary(spark):
    rows = [(1, "WTI", "w", "weekly", T0, (None, [("2026-04-24", " 12.5 "), ("2026-04-17", "x")])),
            (2, "WTI", "m", "monthly", T0, (None, [("2026-03", "7")])),
            (3, "WTI", "w", "weekly", T0, (None, []))]
    got = sorted((r["payload_id"], r["position"], r["period_date"], r["value"])
                 for r in payloads.petroleum_rows(eia(spark, rows)).collect())
    assert got == [(1, 1, dt.date(2026, 4, 24), 12.5), (1, 2, dt.date(2026, 4, 17), None),
                   (2, 1, dt.date(2026, 3, 1), 7.0)]
    summary = payloads.petroleum_summary(eia(spark, rows)).collect()
    assert [(r["payload_id"], r["production_mbd"], r["consumption_mbd"]) for r in summary] == \
        [(1, 12.5, 0.0)]


def test_fred_takes_only_the_newest_observation(spark):
    rows = [(1, "DCOILWTICO", T0, [("2026-04-30", "78.50"), ("2026-04-29", "77")]),
            (2, "DCOILBRENTEU", T0, [("2026-04-30", "."), ("2026-04-29", "77")]),
            (3, "DHHNGSP", T0, []), (4, "OTHER", T0, None)]
    got = {r["payload_id"]: r for r in
           payloads.fred_latest_prices(spark.createDataFrame(rows, FRED_PAYLOADS)).collect()}
    assert (got[1]["commodity_code"], got[1]["price_value"]) == ("WTI", 78.5)
    assert (got[2]["commodity_code"], got[2]["price_value"]) == ("BRENT", None)
    assert got[3]["observation_date"] is None and got[4]["commodity_code"] is None


def test_model_reply_parsing(spark):
    body = ((([("Tight ",), ("supply.",), (None,)], "end_turn"),), (12, 4), None)
    rows = [(1, T0, "m", body, None), (2, T0, "m", None, "service down"),
            (3, T0, "m", (((None, None),), None, "max_tokens"), None)]
    got = {r["response_id"]: r for r in narrative.parse_model_responses(
        spark.createDataFrame(rows, MODEL_RESPONSES)).collect()}
    assert (got[1]["text"], got[1]["input_tokens"], got[1]["output_tokens"],
            got[1]["stop_reason"]) == ("Tight supply.", 12, 4, "end_turn")
    assert got[2]["text"] is None and got[2]["failed"]
    assert (got[3]["text"], got[3]["input_tokens"], got[3]["stop_reason"]) == ("", 0, "max_tokens")
    usage = narrative.model_usage_report(spark.createDataFrame(rows, MODEL_RESPONSES)).first()
    assert (usage["calls"], usage["failed_calls"], usage["input_tokens"], usage["truncated"]) == \
        (3, 1, 12, 1)


def test_conversation_requests_order_turns(spark):
    # Made-up chat turns for the test.
    rows = [(7, 2, "user", "later"), (7, None, "user", "no turn"), (7, 1, "assistant", None),
            (7, 1, "assistant", None), (8, 0, "user", "only")]
    got = {r["conv_id"]: r for r in narrative.conversation_requests(
        spark.createDataFrame(rows, CONVERSATIONS)).collect()}
    assert got[7]["turns"] == 4
    assert [(m["role"], m["content"][0]["text"]) for m in got[7]["messages"]] == [
        ("assistant", ""), ("assistant", ""), ("user", "later"), ("user", "no turn")]
    assert [m["content"][0]["text"] for m in got[8]["messages"]] == ["only"]


class FlakyClient:
    """Throttled on the first call of each prompt, then answers."""

    def __init__(self):
        self.seen = set()

    def complete(self, prompt, max_tokens, temperature):
        if prompt not in self.seen:
            self.seen.add(prompt)
            raise narrative.ModelThrottled("slow down")
        return "ok: " + prompt


class DownClient:
    def complete(self, prompt, max_tokens, temperature):
        raise narrative.ModelUnavailable("service down")


class BrokenClient:
    def complete(self, prompt, max_tokens, temperature):
        raise ValueError("bad request")


# The stub clients travel to the Python workers with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def prompts(spark):
    return spark.createDataFrame([("a", "p1"), ("b", "p2")], "signal_key string, prompt string")


def test_retry_then_success(spark):
    got = narrative.enrich_narratives(prompts(spark), FlakyClient, base_delay=0.0).collect()
    assert sorted((r["ai_analysis"], r["status"], r["attempts"]) for r in got) == \
        [("ok: p1", "analyzed", 2), ("ok: p2", "analyzed", 2)]


def test_failures_become_unavailable_messages(spark):
    down = narrative.enrich_narratives(prompts(spark), DownClient, base_delay=0.0).collect()
    assert all(r["ai_analysis"].startswith("Analysis unavailable:") and "service down" in
               r["ai_analysis"] and r["status"] == "error" and r["attempts"] == 3 for r in down)
    broken = narrative.enrich_narratives(prompts(spark), BrokenClient, base_delay=0.0).collect()
    assert all(r["attempts"] == 1 and "bad request" in r["ai_analysis"] for r in broken)
