"""Structured Streaming jobs: goods-movement ingest, PO-header upsert, user visits and live chat session context."""

from proculus.streaming.chat import current_session_context, start_chat_context
from proculus.streaming.ingest import (
    current_material_documents,
    current_po_headers,
    current_visits,
    start_event_ingest,
    start_header_upsert,
    start_movement_ingest,
)

__all__ = [
    "current_material_documents",
    "current_po_headers",
    "current_session_context",
    "current_visits",
    "start_chat_context",
    "start_event_ingest",
    "start_header_upsert",
    "start_movement_ingest",
]
