"""Spatial crash analysis: maps, hotspots, street segments and related crashes."""
