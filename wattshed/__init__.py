"""Wattshed: a Spark lakehouse for three-phase electricity meter telemetry."""

from wattshed.session import build_session, configure

__all__ = ["build_session", "configure"]
