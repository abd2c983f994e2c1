"""Structured Streaming form of the file audit."""

from tableaudit.streaming.audit import audited_files, stream_audit

__all__ = ["audited_files", "stream_audit"]
