"""Readers for the warehouse's raw inputs: exports, outbox, feeds, JDBC and REST endpoints."""
