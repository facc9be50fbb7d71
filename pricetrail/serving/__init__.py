"""Serving layer: user-facing metrics derived from the marts.

Every function takes marts as DataFrames, so it works on either a build or a published lake.
"""
