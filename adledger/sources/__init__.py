"""Typed readers for the input tables."""

from adledger.sources.tables import load, stream
