"""Exceptions for problems in the data, as opposed to bugs in the code."""


class DataError(ValueError):
    """An input is missing, lacks a required column or violates a constraint needed downstream."""
