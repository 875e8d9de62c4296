"""Analyses, organized as one package per domain.

Each package contains DataFrame transformations, a ``queries`` module that applies them to the
tables in a data folder, and reference SQL under ``sql/`` that defines each exact result.
"""
