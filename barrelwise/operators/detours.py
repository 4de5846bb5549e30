"""How much of a disrupted pipeline's flow the rest of the network could carry."""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelwise.operators.infrastructure import pipe_is_disrupted, pipe_offline

#: Tasks among which the outages of one commodity are dealt; each holds the commodity's network.
SHARES = 16

Network = dict[str, dict[str, float]]


def largest_flow(spare: Network, start: str, end: str, wanted: float) -> float:
    """The largest flow from ``start`` to ``end``, up to ``wanted``, within the ``spare`` capacities.

    Takes the shortest open route time and again; flow sent earlier may be turned back.
    """
    left: Network = {place: dict(ends) for place, ends in spare.items()}
    flow = 0.0
    while flow < wanted:
        came_from, queue = {start: start}, deque([start])
        while queue and end not in came_from:
            place = queue.popleft()
            for other, capacity in left.get(place, {}).items():
                if capacity > 0 and other not in came_from:
                    came_from[other] = place
                    queue.append(other)
        if end not in came_from:
            break
        route, place = [], end
        while place != start:
            route.append((came_from[place], place))
            place = came_from[place]
        step = min(wanted - flow, *(left[a][b] for a, b in route))
        for a, b in route:
            left[a][b] -= step
            back = left.setdefault(b, {})
            back[a] = back.get(a, 0.0) + step
        flow = wanted if step == wanted - flow else flow + step
    return flow


def _detours(outages: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    if outages.empty:
        return pd.DataFrame()
    spare: Network = {}
    for a, b, capacity in links.reindex(columns=["start", "end", "spare"]).itertuples(index=False):
        spare.setdefault(a, {})[b] = capacity
    rows = zip(outages["origin"], outages["destination"], outages["offline_bpd"], strict=True)
    found = [wanted if a == b else largest_flow(spare, a, b, wanted) for a, b, wanted in rows]
    return outages.drop(columns="share").assign(detour_bpd=pd.Series(found, outages.index, "float64"))


def outage_detours(pipes: DataFrame) -> DataFrame:
    """Each disrupted pipeline with the flow that detours could carry, and what stays cut off.

    ``pipes`` are conformed.  Operational pipelines of the same commodity carry up to their spare capacity, from
    origin to destination, over any number of places.  Each outage is taken on its own.
    """
    spare = F.greatest(F.col("capacity_bpd") - F.col("current_flow_bpd"), F.lit(0.0))
    links = (pipes.filter("status = 'Operational'").groupBy("commodity", "origin", "destination")
             .agg(F.sum(spare).alias("spare")).filter("spare > 0")
             # Own names, as both sides of the grouping below come from one table.
             .toDF("carries", "start", "end", "spare")
             .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))))
    outages = pipes.filter(pipe_is_disrupted()).select(
        "pipeline_id", "name", "commodity", "origin", "destination", "status",
        F.greatest(pipe_offline(), F.lit(0.0)).alias("offline_bpd"),
        F.pmod(F.hash("pipeline_id", "name", "origin"), F.lit(SHARES)).alias("share"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in outages.drop("share").schema)
    found = (outages.groupBy("commodity", "share").cogroup(links.groupBy("carries", "share"))
             .applyInPandas(_detours, f"{schema}, detour_bpd double"))
    return found.withColumn("cut_off_bpd", F.col("offline_bpd") - F.col("detour_bpd"))
