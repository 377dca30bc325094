"""Composed jobs: loading sources into staging and building the gold layer."""
