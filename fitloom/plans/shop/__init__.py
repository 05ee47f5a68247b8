"""Modelling shop members' yearly spend from their usage metrics."""
