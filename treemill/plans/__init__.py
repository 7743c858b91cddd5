"""Declarative specifications for layouts, mappings, feeds and data quality rules."""
