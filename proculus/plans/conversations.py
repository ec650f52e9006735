"""Analytics over the assistant's chat log: insights, session memory, context windows and recency.

Every result is a grouped aggregate or a per-group top-n.  Per-session work is
bounded by the length of one conversation; per-user top-n (a user may own a
large share of all sessions) goes through ``operators.top_n_per_group``, whose
plan keeps each map task's best ``n`` rows per group before the shuffle, so no
task ever receives all of one user's sessions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proculus.operators import top_n_per_group

#: Keyword rules for the analysis type of an assistant message, first match wins.
ANALYSIS_RULES = (
    ("consolidation", ("consolidation", "consolidate")),
    ("spend_analysis", ("spend",)),
    ("inventory", ("inventory", "reorder")),
)

#: A vendor id as it appears in message text.
VENDOR_ID_PATTERN = r"VND-\d+"

SNIPPET_CHARS = 200


def unique_messages(chat: DataFrame) -> DataFrame:
    """One row per (session_id, turn); repeated deliveries of a message are copies."""
    return chat.dropDuplicates(["session_id", "turn"])


def analysis_type(content: Column) -> Column:
    """The analysis a message is about, by case-insensitive keywords; NULL when none matches."""
    text = F.lower(content)
    expr = None
    for label, words in ANALYSIS_RULES:
        cond = None
        for w in words:
            c = text.contains(w)
            cond = c if cond is None else cond | c
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def vendor_focus(content: Column) -> Column:
    """The first vendor id in a message that talks about a vendor."""
    found = F.regexp_extract(content, VENDOR_ID_PATTERN, 0)
    return F.when(F.lower(content).contains("vendor") & (found != ""), found)


def snippet(content: Column, chars: int = SNIPPET_CHARS) -> Column:
    """The opening of a message that makes a recommendation."""
    return F.when(F.lower(content).contains("recommend"), F.substring(content, 1, chars))


def message_insights(chat: DataFrame) -> DataFrame:
    """Each assistant message tagged with analysis type, vendor focus and recommendation snippet."""
    msgs = unique_messages(chat.where(F.col("role") == "assistant"))
    content = F.when(F.col("content") != "", F.col("content"))
    return msgs.select(
        "session_id", "turn", "user_id", "ts",
        analysis_type(content).alias("analysis_type"),
        vendor_focus(content).alias("vendor_focus"),
        snippet(content).alias("snippet"),
    )


def _latest_non_null(value: str) -> Column:
    """The value at the highest turn where it is set (an aggregate)."""
    return F.max(F.when(F.col(value).isNotNull(), F.struct(F.col("turn"), F.col(value).alias("v"))))["v"]


def _snippets_in_turn_order() -> Column:
    """Non-NULL snippets of a session in ascending turn order (an aggregate).

    ``collect_set`` on (turn, snippet) makes a re-delivered message count once.
    """
    pairs = F.collect_set(F.when(F.col("snippet").isNotNull(), F.struct("turn", "snippet")))
    return F.transform(F.array_sort(pairs), lambda p: p["snippet"])


def session_context_aggregates() -> list[Column]:
    """The per-session memory aggregates over message insights, shared with the streaming job."""
    return [
        F.min("user_id").alias("user_id"),
        _latest_non_null("analysis_type").alias("current_analysis"),
        _latest_non_null("vendor_focus").alias("vendor_focus"),
        _snippets_in_turn_order().alias("snippets"),
    ]


def session_context(insights: DataFrame) -> DataFrame:
    """Per session: current analysis and vendor focus (latest turn that sets them) and ordered snippets."""
    g = insights.groupBy("session_id").agg(*session_context_aggregates())
    return g.select("session_id", "user_id", "current_analysis", "vendor_focus", "snippets",
                    F.size("snippets").alias("insight_count"))


def recent_messages(chat: DataFrame, n: int = 5, max_chars: int | None = 500) -> DataFrame:
    """The ``n`` latest turns of every session, numbered from 1 (oldest kept) up, content cut to ``max_chars``."""
    # The latest turns are picked before copies are removed, so that no other message's text is shuffled.
    latest = Window.partitionBy("session_id").orderBy(F.col("turn").desc())
    msgs = unique_messages(chat.withColumn("_turn", F.dense_rank().over(latest)).where(F.col("_turn") <= n).drop("_turn"))
    top = top_n_per_group(msgs, ["session_id"], [F.col("turn").desc()], n, rank_col="_newest")
    # At most n rows per session remain, so numbering them oldest first is a small window.
    oldest_first = Window.partitionBy("session_id").orderBy("turn")
    content = F.col("content") if max_chars is None else F.substring("content", 1, max_chars)
    return top.select("session_id", "turn", F.row_number().over(oldest_first).cast("int").alias("position"),
                      "role", "ts", content.alias("content"))


def session_summaries(chat: DataFrame, summary_at: int = 20, rotate_above: int = 50) -> DataFrame:
    """Per session: messages, minutes elapsed, opening and closing text, and summarise/rotate flags."""
    msgs = unique_messages(chat)
    g = msgs.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.count(F.lit(1)).alias("message_count"),
        F.min("ts").alias("_first_ts"),
        F.max("ts").alias("_last_ts"),
        F.min(F.struct("turn", "content"))["content"].alias("_first"),
        F.max(F.struct("turn", "content"))["content"].alias("_last"),
    )
    seconds = F.unix_micros("_last_ts") - F.unix_micros("_first_ts")
    return g.select(
        "session_id", "user_id", "message_count",
        F.round(seconds / F.lit(60_000_000.0), 1).alias("minutes_elapsed"),
        F.substring("_first", 1, 100).alias("first_text"),
        F.substring("_last", 1, 100).alias("last_text"),
        (F.col("message_count") >= summary_at).alias("needs_summary"),
        (F.col("message_count") > rotate_above).alias("should_rotate"),
    )


def user_recent_sessions(chat: DataFrame, as_of_ts: dt.datetime, n: int = 10,
                         expiry_hours: int = 24) -> DataFrame:
    """Each user's ``n`` most recently active sessions, with an expiry mark."""
    sessions = chat.groupBy("user_id", "session_id").agg(
        F.max("ts").alias("last_activity"),
        F.countDistinct("turn").alias("turn_count"))
    top = top_n_per_group(sessions, ["user_id"], [F.col("last_activity").desc(), F.col("session_id").asc()], n,
                          rank_col="recency_rank")
    expires = F.col("last_activity") + F.make_interval(hours=F.lit(expiry_hours))
    return top.select("user_id", "session_id", F.col("recency_rank").cast("int").alias("recency_rank"),
                      "last_activity", "turn_count", (utc_instant(as_of_ts) > expires).alias("is_expired"))


def utc_instant(moment: dt.datetime) -> Column:
    """A timestamp literal for ``moment`` (naive means UTC), independent of the session time zone."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    micros = int(moment.timestamp()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))


def user_preferences(insights: DataFrame) -> DataFrame:
    """Per user, the distinct analysis types worked on, in order of first appearance."""
    firsts = (insights.where(F.col("analysis_type").isNotNull())
              .groupBy("user_id", "analysis_type")
              .agg(F.min(F.struct("ts", "session_id", "turn")).alias("_first")))
    g = firsts.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_first").alias("f"), F.col("analysis_type").alias("t"))))
        .alias("_types"))
    types = F.transform("_types", lambda x: x["t"])
    return g.select("user_id", types.alias("preferred_analysis_types"),
                    F.size(types).alias("type_count"))
