"""Analytic jobs: one lazy function per report, plus a ``<job>_query`` runner
that reads the tables from a folder and applies the default parameters."""
