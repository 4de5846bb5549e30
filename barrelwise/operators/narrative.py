"""Narratives for signals: prompts, batched model calls, and reply parsing.

Only :func:`enrich_narratives` runs Python on executors: ``mapInPandas`` hands
each task an Arrow batch of prompts, and one model client per task answers them
with bounded retries.  The client is injected as a zero-argument factory so the
executors build it themselves (nothing unpicklable crosses from the Spark driver).
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelwise.functions.columns import utc_date

UNAVAILABLE_PREFIX = "Analysis unavailable: "
MAX_TOKENS = 800
TEMPERATURE = 0.3
MAX_ATTEMPTS = 3
TRUNCATED_STOP_REASON = "max_tokens"


class ModelThrottled(RuntimeError):
    """The model service asked the caller to slow down; worth retrying."""


class ModelUnavailable(RuntimeError):
    """The model service is temporarily unavailable; worth retrying."""


RETRYABLE = (ModelThrottled, ModelUnavailable)


# Opening clause of the offline narrator per rating.
OPENINGS = {"Strong Buy": "Fundamentals and momentum point firmly higher",
            "Buy": "Conditions lean supportive", "Hold": "Signals are balanced",
            "Sell": "Conditions lean bearish",
            "Strong Sell": "Fundamentals and momentum point firmly lower"}


class RuleNarrator:
    """Offline narrator that writes a short narrative from the prompt's own figures.

    It is the default client when no model service is configured, so runs stay
    deterministic and need no network; any object with the same ``complete``
    method can stand in for it.
    """

    def complete(self, prompt: str, max_tokens: int = MAX_TOKENS,
                 temperature: float = TEMPERATURE) -> str:
        fields = dict(line.split(": ", 1) for line in prompt.splitlines() if ": " in line)
        code = fields.get("Commodity", "the commodity")
        rating = fields.get("Rating", "Hold")
        score = fields.get("Signal score", "n/a")
        lead = OPENINGS.get(rating, "Mixed signals")
        return (f"{lead} for {code}: score {score} of 100 ({rating}). "
                f"Supply/demand {fields.get('Supply/demand', 'n/a')}, momentum "
                f"{fields.get('Momentum', 'n/a')}, geopolitics {fields.get('Geopolitics', 'n/a')}, "
                f"seasonality {fields.get('Seasonality', 'n/a')}.")


def whole(c: Column) -> Column:
    """A score as whole-number text, halves rounded to even."""
    return F.when(c.isNull(), F.lit("N/A")).otherwise(F.format_string("%.0f", F.bround(c, 0)))


def _or_na(fmt: str, c: Column) -> Column:
    return F.when(c.isNull(), F.lit("N/A")).otherwise(F.format_string(fmt, c))


def prompt_column(price: Column, ret: Column, vol: Column) -> Column:
    """One prompt per signal: code, composite, rating, components and market context."""
    return F.concat_ws(
        "\n",
        F.lit("Write a short market note (three sentences) on this energy signal."),
        F.concat(F.lit("Commodity: "), F.col("commodity_code")),
        F.concat(F.lit("Signal score: "), whole(F.col("composite_score"))),
        F.concat(F.lit("Rating: "), F.coalesce(F.col("signal_rating"), F.lit("N/A"))),
        F.concat(F.lit("Supply/demand: "), whole(F.col("supply_demand_score"))),
        F.concat(F.lit("Momentum: "), whole(F.col("price_momentum_score"))),
        F.concat(F.lit("Geopolitics: "), whole(F.col("geopolitical_score"))),
        F.concat(F.lit("Seasonality: "), whole(F.col("seasonal_score"))),
        F.concat(F.lit("Latest price: "), _or_na("%.2f", price)),
        F.concat(F.lit("30-day return %: "), _or_na("%.2f", ret)),
        F.concat(F.lit("Volatility %: "), _or_na("%.2f", vol)))


SYSTEM_TEXT = ("You are a senior energy market analyst. Support each claim with the figures you are "
               "given and keep it short.")
TEXTS_TYPE = "array<struct<text:string>>"
MESSAGE_TYPE = f"array<struct<role:string,content:{TEXTS_TYPE}>>"


def request_prompt(context: Sequence[str]) -> Column:
    """Prompt for a submitted signal: scores, rating, and the ``context`` columns as a JSON object.

    Missing context stays in the object as null, so the model can tell it from context never asked for.
    """
    def part(label: str, score: str) -> Column:
        return F.concat(F.lit(f"- {label}: "), whole(F.coalesce(score, F.lit(50.0))), F.lit(" of 100"))

    rating = F.coalesce("signal_rating", F.lit("Hold"))
    score = F.coalesce(F.col("composite_score").cast("string"), F.lit("N/A"))
    return F.concat_ws(
        "\n",
        F.concat(F.lit("Assess the market for "), F.col("commodity_code"), F.lit(".")),
        F.concat(F.lit("Signal score: "), score, F.lit(" of 100, rated "), rating),
        part("Supply and demand", "supply_demand_score"), part("Price momentum", "price_momentum_score"),
        part("Geopolitics", "geopolitical_score"), part("Season", "seasonal_score"),
        F.lit("Market context:"), F.to_json(F.struct(*context), {"ignoreNullFields": "false"}),
        F.lit("Write 2-3 paragraphs on risks, opportunities and where the price is heading."))


def request_columns(context: Sequence[str]) -> list[Column]:
    """A complete model request: ``system``, ``messages``, ``max_tokens`` and ``temperature``."""
    def texts(text: Column) -> Column:
        return F.array(F.struct(text.alias("text")))

    message = F.struct(F.lit("user").alias("role"), texts(request_prompt(context)).alias("content"))
    return [texts(F.lit(SYSTEM_TEXT)).cast(TEXTS_TYPE).alias("system"),
            F.array(message).cast(MESSAGE_TYPE).alias("messages"),
            F.lit(MAX_TOKENS).alias("max_tokens"), F.lit(TEMPERATURE).alias("temperature")]


ANSWER = "ai_analysis string, status string, attempts int"
# Simultaneous model calls unless a job asks for another number.
CONCURRENCY = 32


def _call_with_retries(client, prompt: str, attempts: int, base_delay: float,
                       sleep: Callable[[float], None]) -> tuple[str, str, int]:
    delay = base_delay
    for attempt in range(1, attempts + 1):
        try:
            text = client.complete(prompt, max_tokens=MAX_TOKENS, temperature=TEMPERATURE)
            return text, "analyzed", attempt
        except RETRYABLE as exc:
            if attempt == attempts:
                return f"{UNAVAILABLE_PREFIX}{exc}", "error", attempt
            sleep(delay)
            delay *= 2
        except Exception as exc:
            return f"{UNAVAILABLE_PREFIX}{exc}", "error", attempt
    return f"{UNAVAILABLE_PREFIX}no attempt made", "error", 0


def enrich_narratives(prompts: DataFrame, client_factory: Callable[[], object] = RuleNarrator,
                      attempts: int = MAX_ATTEMPTS, base_delay: float = 1.0,
                      concurrency: int = CONCURRENCY) -> DataFrame:
    """Ask the model for one narrative for each row's ``prompt``.

    Adds ``ai_analysis``, ``status`` and ``attempts`` to the other columns.  Throttling and
    unavailability are retried with a doubling delay; any failure becomes
    ``'Analysis unavailable: <error>'`` with status 'error'.  The rows are dealt to
    ``concurrency`` tasks, which bounds simultaneous calls.  Calls have side effects, so
    callers persist the result once rather than re-running this plan.
    """
    # Ship this module with the task so executors need no installed copy of it.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def ask(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for texts in batches:
            out = [_call_with_retries(client, p, attempts, base_delay, time.sleep) for p in texts]
            yield pd.DataFrame({"ai_analysis": [o[0] for o in out], "status": [o[1] for o in out],
                                "attempts": pd.Series([o[2] for o in out], dtype="int32")})

    ask.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    # Not deterministic: the optimizer must neither repeat nor move a call.
    answer = F.pandas_udf(ask, ANSWER).asNondeterministic()
    answered = prompts.repartition(concurrency).withColumn("answer", answer("prompt"))
    return answered.select(*[c for c in prompts.columns if c != "prompt"], "answer.*")


def _parsed_reply_columns() -> list[Column]:
    blocks = F.col("body.output.message.content")
    text = F.when(F.col("body").isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.array_join(F.transform(blocks, lambda b: F.coalesce(b["text"], F.lit(""))), ""),
                   F.lit("")))
    return [
        text.alias("text"),
        F.coalesce(F.col("body.usage.inputTokens"), F.lit(0)).cast("bigint").alias("input_tokens"),
        F.coalesce(F.col("body.usage.outputTokens"), F.lit(0)).cast("bigint").alias("output_tokens"),
        F.coalesce(F.col("body.stopReason"), F.col("body.output.message.stopReason"))
        .alias("stop_reason"),
        F.col("error").isNotNull().alias("failed")]


def parse_model_responses(responses: DataFrame) -> DataFrame:
    """Narrative text, token counts, stop reason and failure flag per stored reply."""
    return responses.select("response_id", "model_ref", *_parsed_reply_columns())


def model_usage_report(responses: DataFrame) -> DataFrame:
    """Calls, failures, tokens and truncated replies per model and UTC day."""
    parsed = responses.select("model_ref", utc_date("requested_at").alias("usage_date"),
                              *_parsed_reply_columns())
    return parsed.groupBy("model_ref", "usage_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("calls"),
        F.count_if("failed").cast("bigint").alias("failed_calls"),
        F.sum("input_tokens").cast("bigint").alias("input_tokens"),
        F.sum("output_tokens").cast("bigint").alias("output_tokens"),
        F.count_if(F.col("stop_reason") == TRUNCATED_STOP_REASON).cast("bigint").alias("truncated"))


def conversation_requests(turns: DataFrame) -> DataFrame:
    """One ordered request message list per conversation.

    Turns sort ascending with NULL turns last, then by role and text.  The list
    is the request itself, so one conversation's turns form one row.
    """
    item = F.struct(F.col("turn").isNull().alias("k0"), F.col("turn").alias("k1"),
                    F.col("role").alias("k2"), F.coalesce("text", F.lit("")).alias("k3"))
    grouped = turns.groupBy("conv_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("turns"),
        F.array_sort(F.collect_list(item)).alias("items"))
    messages = F.transform("items", lambda m: F.struct(
        m["k2"].alias("role"), F.array(F.struct(m["k3"].alias("text"))).alias("content")))
    return grouped.select("conv_id", "turns", messages.cast(MESSAGE_TYPE).alias("messages"))
