"""Structured Streaming jobs."""

from .jobs import (LINE_COLUMNS, MATERIAL_STREAM_RULES, definition_key, read_delivery_trends,
                   read_exception_sink, start_delivery_trend_stream, start_material_dq_stream,
                   start_otd_stream)

__all__ = ["LINE_COLUMNS", "MATERIAL_STREAM_RULES", "definition_key", "read_delivery_trends", "read_exception_sink",
           "start_delivery_trend_stream", "start_material_dq_stream", "start_otd_stream"]
