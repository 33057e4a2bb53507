"""Analytical reports built on the warehouse tables."""
