"""Warehouse tables, load log, daily load and report export."""
