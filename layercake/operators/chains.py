"""Following next-page links through landed pages.

Every landed page points to at most one successor (the landed page whose
request_url equals its ``info.next``). Chains are resolved by pointer jumping:
each round joins the page table with itself so every page's pointer skips
twice as far, adding up the pages passed. A chain of n pages needs about
log2(n) rounds, each one equi-join shuffle of the page table; no chain is ever
collected into one task or onto the driver. Each round's result is stored and
read back, which keeps the plan short and its size estimates true.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.storage import Warehouse

INFO_SCHEMA = "info struct<next: string, prev: string>"


def page_links(pages: DataFrame) -> DataFrame:
    """Landed pages whose body is a JSON object with ``info``: url, page, next and prev urls."""
    info = F.from_json("body", INFO_SCHEMA).getField("info")
    return pages.select("endpoint", "request_url", "page", info.alias("info")) \
        .filter(F.col("info").isNotNull()) \
        .select("endpoint", "request_url", "page", F.col("info.next").alias("next_url"),
                F.col("info.prev").alias("prev_url"))


def page_chain_walk(pages: DataFrame) -> DataFrame:
    """Per chain start (a landed page with a null prev link): pages reached, last page, outcome.

    outcome is 'end' when the last visited page has no next link, 'gap' when its next
    link names a page that was not landed, and 'loop' when the links lead back to a page
    of the chain; pages_reached then counts each page once, and last_page is the last new one.
    """
    wh = Warehouse.for_run(pages.sparkSession, "page_chain_walk")
    links = wh.write(page_links(pages), "walk", "links")
    known = links.select(F.col("request_url").alias("nxt"), F.lit(True).alias("landed_next"))
    # ptr: the page this node currently points at (NULL once it reaches its chain's last page);
    # dist: pages from the node up to, but not including, ptr; last: url of the last page seen.
    state = wh.write(links.join(known, links.next_url == known.nxt, "left").select(
        "request_url",
        F.when(F.col("landed_next"), F.col("next_url")).alias("ptr"),
        F.lit(1).cast("bigint").alias("dist"),
        F.col("request_url").alias("last"),
    ), "walk", "jumps_0")
    jumps = [state]
    # A pointer that has skipped more pages than were landed can only be in a loop.
    while 2 ** (len(jumps) - 1) <= links.count() and not state.filter(F.col("ptr").isNotNull()).isEmpty():
        done, going = state.filter(F.col("ptr").isNull()), state.filter(F.col("ptr").isNotNull())
        succ = state.select(F.col("request_url").alias("s_url"), F.col("ptr").alias("s_ptr"),
                            F.col("dist").alias("s_dist"), F.col("last").alias("s_last"))
        moved = going.join(succ, going.ptr == succ.s_url).select(
            "request_url", F.col("s_ptr").alias("ptr"), (F.col("dist") + F.col("s_dist")).alias("dist"),
            F.col("s_last").alias("last"))
        state = wh.write(done.unionByName(moved), "walk", f"jumps_{len(jumps)}")
        jumps.append(state)
    ends = links.select(F.col("request_url").alias("last"), F.col("page").alias("last_page"),
                        F.col("next_url").alias("last_next"))
    starts = links.filter(F.col("prev_url").isNull()).select(
        "endpoint", "request_url", F.col("page").alias("start_page"))
    walked = starts.join(state, "request_url")
    finished = walked.filter(F.col("ptr").isNull()).join(ends, "last").select(
        "endpoint", "start_page", F.col("dist").cast("int").alias("pages_reached"),
        F.col("last_page").cast("int").alias("last_page"),
        F.when(F.col("last_next").isNull(), F.lit("end")).otherwise(F.lit("gap")).alias("outcome"))
    looped = walked.filter(F.col("ptr").isNotNull()).select("endpoint", "start_page", "request_url")
    if looped.isEmpty():
        return finished
    reached = looped.withColumn("at", F.col("request_url"))
    for i, jump in enumerate(jumps):  # each round doubles how far the pages reached lie from the start
        further = reached.join(jump.select(F.col("request_url").alias("at"), "ptr"), "at").filter("ptr IS NOT NULL") \
            .select("endpoint", "start_page", "request_url", F.col("ptr").alias("at"))
        reached = wh.write(reached.unionByName(further).distinct(), "walk", f"reached_{i}")
    stopped = reached.groupBy("endpoint", "start_page", "request_url").agg(F.count("*").cast("int").alias("pages_reached")) \
        .select("endpoint", "start_page", "pages_reached", F.col("request_url").alias("at"))
    for i, jump in enumerate(jumps):  # go pages_reached - 1 steps, one power of two at a time
        step = jump.select(F.col("request_url").alias("at"), "ptr")
        go = F.shiftright(F.col("pages_reached") - 1, i).bitwiseAND(F.lit(1)) == 1
        stopped = wh.write(stopped.join(step, "at").select(
            "endpoint", "start_page", "pages_reached", F.when(go, F.col("ptr")).otherwise(F.col("at")).alias("at")),
            "walk", f"stopped_{i}")
    last = links.select(F.col("request_url").alias("at"), F.col("page").cast("int").alias("last_page"))
    return finished.unionByName(stopped.join(last, "at").select(
        "endpoint", "start_page", "pages_reached", "last_page", F.lit("loop").alias("outcome")))


def crawl_frontier(responses: DataFrame, landed: DataFrame) -> DataFrame:
    """Every URL that was requested or is linked to, but has no landed page.

    With it come how often it was requested, the status of the latest request, and how
    many landed pages link to it.
    """
    info = F.from_json("body", INFO_SCHEMA).getField("info")
    urls = F.filter(F.array_distinct(F.array(info["next"], info["prev"])), lambda u: u.isNotNull() & (u != ""))
    linked = landed.select(F.explode(urls).alias("request_url")).groupBy("request_url").agg(F.count("*").alias("linked_by"))
    asked = responses.groupBy("request_url").agg(
        F.count("*").alias("attempts"), F.max_by("status_code", F.struct("fetched_at", "response_id")).alias("last_status"))
    return asked.join(linked, "request_url", "full").join(landed.select("request_url"), "request_url", "left_anti").select(
        "request_url", F.coalesce("attempts", F.lit(0)).alias("attempts"), F.col("last_status").cast("int").alias("last_status"),
        F.coalesce("linked_by", F.lit(0)).alias("linked_by"))
