"""Reusable column expressions for the warehouse's business definitions."""
