"""Celeiro turns farm surveys and public farm statistics into analysis-ready Spark tables."""

from celeiro.session import build_session
from celeiro.warehouse import Table, Warehouse

__all__ = ["Table", "Warehouse", "build_session"]
