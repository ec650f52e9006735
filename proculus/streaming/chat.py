"""Keep each chat session's assistant context current while messages arrive as a stream.

Insight columns (analysis type, vendor focus, snippet) are computed JVM-side
on the stream; the per-session memory is a Structured Streaming state keyed by
session id, updated with ``applyInPandasWithState``.  The state of a session
holds only what its context needs: the highest turn that set an analysis type
and its value, the same for vendor focus, and the snippets by turn.  Updating
it is idempotent and order-free (a maximum and a keyed map), so a message that
arrives after later turns, or arrives twice, leaves the same context as an
in-order, once-only delivery.  The state size is bounded by one session's
insights, never by a user or by the whole log.

Each micro-batch appends the sessions it changed to a Parquet table, numbered
by how often their memory has changed; the highest number is the current
context.  A restart resumes from the stream checkpoint (offsets plus state
store) without losing or repeating a message.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from proculus.operators import Sql, keep_first
from proculus.plans import conversations
from proculus.sources.schemas import RAW_SCHEMAS
from proculus.streaming.ingest import ingested, read_landing, start_append

#: Columns of the session context table.
CONTEXT_SCHEMA = StructType([
    StructField("session_id", StringType()),
    StructField("user_id", StringType()),
    StructField("current_analysis", StringType()),
    StructField("vendor_focus", StringType()),
    StructField("snippets", ArrayType(StringType())),
    StructField("insight_count", IntegerType()),
])

#: The same with the number of the change, as the stream writes them.
CHANGE_SCHEMA = StructType([*CONTEXT_SCHEMA, StructField("change", LongType())])

#: Per-session state: one JSON document (see ``_merge``).
STATE_SCHEMA = StructType([StructField("memory", StringType())])


def insight_stream(messages: DataFrame) -> DataFrame:
    """Assistant messages of a (streaming) frame with their insight columns."""
    content = F.when(F.col("content") != "", F.col("content"))
    return messages.where(F.col("role") == "assistant").select(
        "session_id", "user_id", "turn",
        conversations.analysis_type(content).alias("analysis_type"),
        conversations.vendor_focus(content).alias("vendor_focus"),
        conversations.snippet(content).alias("snippet"),
    )


def _later(current, turn: int, value):
    """The (turn, value) pair with the higher turn, ignoring NULL values."""
    if value is None or (isinstance(value, float) and pd.isna(value)):
        return current
    if current is None or turn > current[0]:
        return [turn, value]
    return current


def _merge(memory: dict, rows: pd.DataFrame) -> dict:
    for turn, user, analysis, vendor, snip in zip(rows["turn"], rows["user_id"], rows["analysis_type"],
                                                  rows["vendor_focus"], rows["snippet"]):
        turn = int(turn)
        if user is not None and (memory["user_id"] is None or user < memory["user_id"]):
            memory["user_id"] = user
        memory["analysis"] = _later(memory["analysis"], turn, analysis)
        memory["vendor"] = _later(memory["vendor"], turn, vendor)
        if snip is not None and not (isinstance(snip, float) and pd.isna(snip)):
            memory["snippets"][str(turn)] = snip
    return memory


def update_session(key, batches, state):
    """Fold one session's new insight rows into its memory and emit its context."""
    if state.exists:
        memory = json.loads(state.get[0])
    else:
        memory = {"user_id": None, "analysis": None, "vendor": None, "snippets": {}, "change": 0}
    for rows in batches:
        memory = _merge(memory, rows)
    memory["change"] += 1
    state.update((json.dumps(memory),))
    snippets = [memory["snippets"][t] for t in sorted(memory["snippets"], key=int)]
    yield pd.DataFrame({
        "session_id": [key[0]],
        "user_id": [memory["user_id"]],
        "current_analysis": [memory["analysis"][1] if memory["analysis"] else None],
        "vendor_focus": [memory["vendor"][1] if memory["vendor"] else None],
        "snippets": [snippets],
        "insight_count": [len(snippets)],
        "change": [memory["change"]],
    })


def start_chat_context(spark: SparkSession, source: str, root: str, *, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Stream chat-message files from ``source`` and keep the session contexts under ``root`` current."""
    # Ship this module's state function with the job itself, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    messages = read_landing(spark, source, RAW_SCHEMAS["chat_messages"], max_files_per_trigger)
    contexts = insight_stream(messages).groupBy("session_id").applyInPandasWithState(
        update_session, CHANGE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return start_append(contexts, root, available_now)


def current_session_context(spark: SparkSession, root: str) -> DataFrame:
    """The session context table as of everything streamed so far."""
    return keep_first(ingested(spark, root, CHANGE_SCHEMA), ["session_id"], [Sql("-change")]).select(*CONTEXT_SCHEMA.names)
