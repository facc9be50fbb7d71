"""Audits, profiles, backtests and models for analysts who maintain the lookups and methodology."""
